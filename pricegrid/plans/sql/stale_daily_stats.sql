-- Stored daily statistics that disagree with a recomputation from the stored prices.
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
         pk AS peak_hour, vl AS valley_hour
  FROM agg
)
SELECT coalesce(s.series_id, f.series_id) AS series_id,
       CAST(coalesce(s.fecha, f.fecha) AS DATE) AS price_date,
       CASE WHEN s.series_id IS NULL THEN 'missing'
            WHEN f.series_id IS NULL THEN 'orphan'
            ELSE 'changed' END AS status,
       CAST(s.precio_medio AS DECIMAL(10, 5)) AS stored_avg,
       CAST(f.avg_price AS DECIMAL(10, 5)) AS fresh_avg
FROM stored_daily_stats s
FULL OUTER JOIN fresh f ON s.series_id = f.series_id AND s.fecha = f.fecha
WHERE s.series_id IS NULL OR f.series_id IS NULL
   OR s.precio_medio IS DISTINCT FROM f.avg_price
   OR s.precio_maximo IS DISTINCT FROM f.max_price
   OR s.precio_minimo IS DISTINCT FROM f.min_price
   OR s.hora_pico IS DISTINCT FROM f.peak_hour
   OR s.hora_valle IS DISTINCT FROM f.valley_hour
