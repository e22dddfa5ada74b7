-- Number of valid insert-only landed rows whose hour is not in the history.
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
), io AS (SELECT v.* FROM v JOIN price_series s ON s.series_id = v.series_id AND s.write_policy = 'insert_only'), hk AS (SELECT DISTINCT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour FROM price_history), n AS (
SELECT seq, series_id, price_date, price_hour, price_value AS price, unit FROM io
WHERE NOT EXISTS (SELECT 1 FROM hk WHERE hk.series_id = io.series_id AND hk.price_date = io.price_date
                  AND hk.price_hour = io.price_hour)
)
SELECT CAST(count(*) AS BIGINT) AS rows_appended FROM n
