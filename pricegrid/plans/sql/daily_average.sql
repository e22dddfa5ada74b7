-- Unrounded mean of non-null prices per series and day.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
)
SELECT series_id, price_date, CAST(avg(price) AS DOUBLE) AS avg_price
FROM h GROUP BY series_id, price_date
