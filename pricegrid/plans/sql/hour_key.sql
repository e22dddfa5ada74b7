-- Text key 'YYYY-MM-DD-H' of each stored price row.
SELECT series_id, CAST(fecha AS DATE) AS price_date, CAST(hora AS INTEGER) AS price_hour,
       strftime(fecha, '%Y-%m-%d') || '-' || CAST(hora AS VARCHAR) AS hour_key
FROM stored_prices
