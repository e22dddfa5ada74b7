-- The hour with most exceedances of 150 per series, earliest hour on ties.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
), span AS (SELECT min(price_date) AS lo, max(price_date) AS hi FROM h), r AS (
  SELECT series_id, price_hour, count(*) AS high_count FROM h WHERE price > 150 GROUP BY series_id, price_hour
)
SELECT series_id,
       CAST(first(price_hour ORDER BY high_count DESC, price_hour ASC) AS INTEGER) AS worst_hour,
       CAST(max(high_count) AS BIGINT) AS high_count,
       CAST(100.0 * max(high_count) / (SELECT hi - lo + 1 FROM span) AS DOUBLE) AS risk_pct
FROM r GROUP BY series_id
