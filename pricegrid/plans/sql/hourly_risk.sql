-- Exceedances of 150 per hour of day as a share of the span's calendar days.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
), span AS (SELECT min(price_date) AS lo, max(price_date) AS hi FROM h)
SELECT series_id, CAST(price_hour AS INTEGER) AS price_hour, CAST(count(*) AS BIGINT) AS high_count,
       CAST((SELECT hi - lo + 1 FROM span) AS INTEGER) AS days,
       CAST(100.0 * count(*) / (SELECT hi - lo + 1 FROM span) AS DOUBLE) AS risk_pct
FROM h WHERE price > 150 GROUP BY series_id, price_hour
