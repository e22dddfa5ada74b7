-- Hourly rows with daily mean, threshold 150 and the series' first and last time.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
), t AS (
  SELECT *, CAST(price_date AS TIMESTAMP) + price_hour * INTERVAL 1 HOUR AS ts FROM h
)
SELECT series_id, ts, CAST(price AS DOUBLE) AS price,
       CAST(avg(price) OVER (PARTITION BY series_id, price_date) AS DOUBLE) AS daily_avg,
       CAST(150 AS DOUBLE) AS threshold,
       min(ts) OVER (PARTITION BY series_id) AS first_ts,
       max(ts) OVER (PARTITION BY series_id) AS last_ts
FROM t
