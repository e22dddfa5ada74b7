-- Stored prices after merging the latest valid landed row of every upsert key.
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
), up AS (SELECT v.* FROM v JOIN price_series s ON s.series_id = v.series_id AND s.write_policy = 'upsert'), b AS (
  SELECT series_id, price_date, price_hour, arg_max(price, seq) AS price, arg_max(unit, seq) AS unit
  FROM up GROUP BY series_id, price_date, price_hour
)
SELECT coalesce(s.series_id, b.series_id) AS series_id,
       CAST(coalesce(s.fecha, b.price_date) AS DATE) AS price_date,
       CAST(coalesce(s.hora, b.price_hour) AS INTEGER) AS price_hour,
       CAST(CASE WHEN b.series_id IS NOT NULL THEN b.price ELSE s.precio_kwh END AS DECIMAL(10, 5)) AS price,
       CASE WHEN b.series_id IS NOT NULL THEN b.unit ELSE s.unidad END AS unit,
       CAST(CASE WHEN s.series_id IS NOT NULL THEN s.fecha_creacion
                 ELSE (SELECT max(landed_at) FROM landed_prices) END AS TIMESTAMP) AS created_at
FROM stored_prices s
FULL OUTER JOIN b ON s.series_id = b.series_id AND s.fecha = b.price_date AND s.hora = b.price_hour
