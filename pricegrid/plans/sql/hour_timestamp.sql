-- Midnight of each stored date plus its hour, as a zone-less timestamp.
SELECT series_id, CAST(fecha AS DATE) AS price_date, CAST(hora AS INTEGER) AS price_hour,
       CAST(fecha AS TIMESTAMP) + hora * INTERVAL 1 HOUR AS ts
FROM stored_prices
