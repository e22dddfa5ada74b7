-- Stored prices per series in date and hour order with their 1-based position.
SELECT series_id,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY fecha, hora) AS BIGINT) AS row_no,
       CAST(fecha AS DATE) AS price_date,
       CAST(hora AS INTEGER) AS price_hour,
       CAST(precio_kwh AS DECIMAL(10, 5)) AS price,
       unidad AS unit
FROM stored_prices
