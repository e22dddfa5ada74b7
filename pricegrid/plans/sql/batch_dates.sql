-- Distinct series and dates of the landed rows with their row count.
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
)
SELECT series_id, price_date, CAST(count(*) AS BIGINT) AS row_count
FROM c WHERE price_date IS NOT NULL GROUP BY series_id, price_date
