-- All stored daily statistics in canonical names.
SELECT series_id, CAST(fecha AS DATE) AS price_date,
       CAST(precio_medio AS DECIMAL(10, 5)) AS avg_price,
       CAST(precio_maximo AS DECIMAL(10, 5)) AS max_price,
       CAST(precio_minimo AS DECIMAL(10, 5)) AS min_price,
       CAST(hora_pico AS INTEGER) AS peak_hour,
       CAST(hora_valle AS INTEGER) AS valley_hour
FROM stored_daily_stats
