-- Mean, max, min, sample std and row counts per series over the stored span.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
)
SELECT series_id, CAST(avg(price) AS DOUBLE) AS avg_price, CAST(max(price) AS DOUBLE) AS max_price,
       CAST(min(price) AS DOUBLE) AS min_price, CAST(stddev_samp(price) AS DOUBLE) AS std_price,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(price) AS BIGINT) AS priced_rows
FROM h GROUP BY series_id
