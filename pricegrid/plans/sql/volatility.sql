-- Coefficient of variation in percent per series.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
)
SELECT series_id,
       CAST(stddev_samp(price) / NULLIF(avg(price), 0) * 100 AS DOUBLE) AS volatility_pct
FROM h GROUP BY series_id
