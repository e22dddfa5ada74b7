-- Hours strictly above 150 and their share of all rows per series.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
)
SELECT series_id, CAST(count(*) FILTER (WHERE price > 150) AS BIGINT) AS high_hours,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(100.0 * count(*) FILTER (WHERE price > 150) / count(*) AS DOUBLE) AS high_pct
FROM h GROUP BY series_id
