-- Exact interpolated percentiles per series as five labelled rows.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
), series AS (SELECT DISTINCT series_id FROM h),
p AS (SELECT * FROM (VALUES (10, 'P10', 0.10), (25, 'P25', 0.25), (50, 'Mediana (P50)', 0.50),
                            (75, 'P75', 0.75), (90, 'P90', 0.90)) AS p(percentile, label, f)),
q AS (SELECT series_id, quantile_cont(price, [0.10, 0.25, 0.50, 0.75, 0.90]) AS qs
      FROM h WHERE price IS NOT NULL GROUP BY series_id)
SELECT s.series_id, CAST(p.percentile AS INTEGER) AS percentile, p.label,
       CAST(q.qs[CASE p.percentile WHEN 10 THEN 1 WHEN 25 THEN 2 WHEN 50 THEN 3 WHEN 75 THEN 4 ELSE 5 END] AS DOUBLE) AS value
FROM series s CROSS JOIN p LEFT JOIN q ON q.series_id = s.series_id
