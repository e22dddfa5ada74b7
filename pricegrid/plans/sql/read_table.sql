-- The stored prices with their creation time, in canonical names.
SELECT series_id, CAST(fecha AS DATE) AS price_date, CAST(hora AS INTEGER) AS price_hour,
       CAST(precio_kwh AS DECIMAL(10, 5)) AS price, unidad AS unit,
       CAST(fecha_creacion AS TIMESTAMP) AS created_at
FROM stored_prices
