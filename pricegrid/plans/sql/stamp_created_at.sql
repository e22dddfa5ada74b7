-- Creation time per stored or landed upsert key; new keys get the latest landing time.
WITH c AS (
  SELECT seq, series_id, landed_at, fecha, hora, precio_kwh, unidad,
         CASE WHEN regexp_matches(trim(fecha), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(trim(fecha) AS DATE) END AS price_date,
         CASE WHEN regexp_matches(trim(hora), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(hora) AS INTEGER) END AS price_hour,
         TRY_CAST(trim(precio_kwh) AS DECIMAL(10, 5)) AS price,
         unidad AS unit
  FROM landed_prices
), v AS (
  SELECT c.*, TRY_CAST(trim(precio_kwh) AS DOUBLE) AS price_value FROM c
  WHERE price_date IS NOT NULL AND price_hour BETWEEN 0 AND 23 AND price IS NOT NULL
    AND unit IS NOT NULL AND length(unit) <= 10
), up AS (SELECT v.* FROM v JOIN price_series s ON s.series_id = v.series_id AND s.write_policy = 'upsert'), k AS (SELECT DISTINCT series_id, price_date, price_hour FROM up)
SELECT coalesce(s.series_id, k.series_id) AS series_id,
       CAST(coalesce(s.fecha, k.price_date) AS DATE) AS price_date,
       CAST(coalesce(s.hora, k.price_hour) AS INTEGER) AS price_hour,
       s.series_id IS NULL AS is_new,
       CAST(CASE WHEN s.series_id IS NOT NULL THEN s.fecha_creacion
                 ELSE (SELECT max(landed_at) FROM landed_prices) END AS TIMESTAMP) AS created_at
FROM stored_prices s
FULL OUTER JOIN k ON s.series_id = k.series_id AND s.fecha = k.price_date AND s.hora = k.price_hour
