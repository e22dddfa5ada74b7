-- Statistics of every stored series and date; stored creation times kept.
WITH agg AS (
  SELECT series_id, fecha,
         sum(CAST(precio_kwh * 100000 AS BIGINT)) AS s5, count(precio_kwh) AS n,
         max(precio_kwh) AS mx, min(precio_kwh) AS mn,
         first(hora ORDER BY precio_kwh DESC, hora ASC) AS pk,
         first(hora ORDER BY precio_kwh ASC, hora ASC) AS vl
  FROM stored_prices GROUP BY series_id, fecha
), fresh AS (
  SELECT series_id, fecha,
         CAST(CAST(sign(s5) * ((2 * abs(s5) + n) // (2 * n)) AS DECIMAL(18, 0))
              * CAST(0.00001 AS DECIMAL(10, 5)) AS DECIMAL(10, 5)) AS avg_price,
         CAST(mx AS DECIMAL(10, 5)) AS max_price, CAST(mn AS DECIMAL(10, 5)) AS min_price,
         CAST(pk AS INTEGER) AS peak_hour, CAST(vl AS INTEGER) AS valley_hour
  FROM agg
), clock AS (SELECT max(fecha_creacion) AS now FROM stored_daily_stats)
SELECT f.series_id, CAST(f.fecha AS DATE) AS price_date, f.avg_price, f.max_price, f.min_price,
       f.peak_hour, f.valley_hour,
       CAST(CASE WHEN s.series_id IS NOT NULL THEN s.fecha_creacion ELSE (SELECT now FROM clock) END AS TIMESTAMP) AS created_at
FROM fresh f LEFT JOIN stored_daily_stats s ON s.series_id = f.series_id AND s.fecha = f.fecha
