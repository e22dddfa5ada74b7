-- Mean, extremes and hours below zero or above 150 per series and calendar month.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price
  FROM price_history
)
SELECT series_id, CAST(date_trunc('month', price_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS row_count, CAST(avg(price) AS DOUBLE) AS avg_price,
       CAST(min(price) AS DOUBLE) AS min_price, CAST(max(price) AS DOUBLE) AS max_price,
       CAST(count(*) FILTER (WHERE price < 0) AS BIGINT) AS negative_hours,
       CAST(count(*) FILTER (WHERE price > 150) AS BIGINT) AS high_hours
FROM h GROUP BY series_id, date_trunc('month', price_date)
