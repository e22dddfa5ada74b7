-- Gap between dearest and cheapest band means beyond 30 percent.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
), span AS (SELECT min(price_date) AS lo, max(price_date) AS hi FROM h),
per AS (SELECT lo AS cs, hi AS ce, CAST(lo - CAST(hi - lo AS INTEGER) AS DATE) AS ps, CAST(lo - 1 AS DATE) AS pe FROM span),
r AS (
  SELECT h.*, h.price_date BETWEEN per.cs AND per.ce AS is_cur, h.price_date BETWEEN per.ps AND per.pe AS is_prev
  FROM h, per
), bands AS (
  SELECT * FROM (VALUES ('Valle (0-7h)', 1, 0, 7), ('Llano (8-17h)', 2, 8, 17),
                        ('Punta (18-23h)', 3, 18, 23)) AS b(band, band_order, lo, hi)
), a AS (
  SELECT series_id, count(*) FILTER (WHERE is_cur) AS cur_rows, count(*) FILTER (WHERE is_prev) AS prev_rows,
         avg(price) FILTER (WHERE is_cur) AS cur_avg, avg(price) FILTER (WHERE is_prev) AS prev_avg,
         stddev_samp(price) FILTER (WHERE is_cur) AS cur_std,
         count(*) FILTER (WHERE is_cur AND price > 150) AS high_hours
  FROM r GROUP BY series_id
), bm AS (
  SELECT a.series_id, b.band, b.band_order, avg(r.price) AS av,
         sum(CAST(r.price AS DECIMAL(30, 10))) / count(r.price) AS ex
  FROM a CROSS JOIN bands b
  LEFT JOIN r ON r.series_id = a.series_id AND r.is_cur AND r.price_hour BETWEEN b.lo AND b.hi
  GROUP BY a.series_id, b.band, b.band_order
), ext AS (
  SELECT series_id,
         first(band ORDER BY ex DESC, band_order ASC) FILTER (WHERE ex IS NOT NULL) AS dearest_band,
         first(av ORDER BY ex DESC, band_order ASC) FILTER (WHERE ex IS NOT NULL) AS dearest_avg,
         first(band ORDER BY ex ASC, band_order ASC) FILTER (WHERE ex IS NOT NULL) AS cheapest_band,
         first(av ORDER BY ex ASC, band_order ASC) FILTER (WHERE ex IS NOT NULL) AS cheapest_avg
  FROM bm GROUP BY series_id
), m AS (
  SELECT a.series_id, a.prev_rows > 0 AS has_previous,
         CASE WHEN a.prev_rows > 0 THEN (a.cur_avg - a.prev_avg) / NULLIF(a.prev_avg, 0) * 100 ELSE 0 END AS avg_change_pct,
         a.cur_std / NULLIF(a.cur_avg, 0) * 100 AS volatility_pct,
         100.0 * a.high_hours / a.cur_rows AS high_pct,
         (e.dearest_avg - e.cheapest_avg) / NULLIF(e.cheapest_avg, 0) * 100 AS spread_pct,
         e.dearest_band, e.cheapest_band
  FROM a JOIN ext e ON e.series_id = a.series_id
  WHERE a.cur_rows > 0
)
SELECT series_id, 4 AS rule_order, 'band_dispersion' AS code, CAST(spread_pct AS DOUBLE) AS metric,
       dearest_band, cheapest_band, 'Strong band dispersion: ' || dearest_band || ' is ' || CAST(CAST(CAST(spread_pct AS VARCHAR) AS DECIMAL(38, 1)) AS VARCHAR) || '% dearer than ' || cheapest_band AS message
FROM m WHERE spread_pct > 30
