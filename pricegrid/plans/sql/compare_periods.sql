-- Current period (the last stored date and 30 days before) beside the previous period, with percent changes.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
), span AS (SELECT CAST(max(price_date) - 30 AS DATE) AS lo, max(price_date) AS hi FROM h),
per AS (SELECT lo AS cs, hi AS ce, CAST(lo - CAST(hi - lo AS INTEGER) AS DATE) AS ps, CAST(lo - 1 AS DATE) AS pe FROM span),
r AS (
  SELECT h.*, h.price_date BETWEEN per.cs AND per.ce AS is_cur, h.price_date BETWEEN per.ps AND per.pe AS is_prev
  FROM h, per
), a AS (
  SELECT series_id, count(*) FILTER (WHERE is_cur) AS cur_rows, count(*) FILTER (WHERE is_prev) AS prev_rows,
         avg(price) FILTER (WHERE is_cur) AS cur_avg, max(price) FILTER (WHERE is_cur) AS cur_max,
         min(price) FILTER (WHERE is_cur) AS cur_min, avg(price) FILTER (WHERE is_prev) AS prev_avg,
         max(price) FILTER (WHERE is_prev) AS prev_max, min(price) FILTER (WHERE is_prev) AS prev_min
  FROM r GROUP BY series_id
)
SELECT series_id, CAST(cur_avg AS DOUBLE) AS cur_avg, CAST(cur_max AS DOUBLE) AS cur_max,
       CAST(cur_min AS DOUBLE) AS cur_min, CAST(prev_avg AS DOUBLE) AS prev_avg,
       CAST(prev_max AS DOUBLE) AS prev_max, CAST(prev_min AS DOUBLE) AS prev_min,
       prev_rows > 0 AS has_previous,
       CAST(CASE WHEN prev_rows > 0 THEN (cur_avg - prev_avg) / NULLIF(prev_avg, 0) * 100 ELSE 0 END AS DOUBLE) AS avg_change_pct,
       CAST(CASE WHEN prev_rows > 0 THEN (cur_max - prev_max) / NULLIF(prev_max, 0) * 100 ELSE 0 END AS DOUBLE) AS max_change_pct,
       CAST(CASE WHEN prev_rows > 0 THEN (cur_min - prev_min) / NULLIF(prev_min, 0) * 100 ELSE 0 END AS DOUBLE) AS min_change_pct
FROM a WHERE cur_rows > 0
