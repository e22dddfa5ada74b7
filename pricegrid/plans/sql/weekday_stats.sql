-- Mean and sample std per weekday (Monday 0), all seven days per series.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
), series AS (SELECT DISTINCT series_id FROM h),
days AS (SELECT * FROM (VALUES (0, 'Lunes'), (1, 'Martes'), (2, 'Miércoles'), (3, 'Jueves'),
                               (4, 'Viernes'), (5, 'Sábado'), (6, 'Domingo')) AS d(weekday, weekday_es)),
grid AS (SELECT s.series_id, d.* FROM series s CROSS JOIN days d)
SELECT g.series_id, CAST(g.weekday AS INTEGER) AS weekday, g.weekday_es,
       CAST(avg(h.price) AS DOUBLE) AS avg_price, CAST(stddev_samp(h.price) AS DOUBLE) AS std_price
FROM grid g
LEFT JOIN h ON h.series_id = g.series_id AND isodow(h.price_date) - 1 = g.weekday
GROUP BY g.series_id, g.weekday, g.weekday_es
