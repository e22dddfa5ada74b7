-- Percent change of the mean between the last stored date with 30 days before it and the period before it.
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
  SELECT series_id, count(*) FILTER (WHERE is_cur) AS cur_rows,
         avg(price) FILTER (WHERE is_cur) AS cur_avg, avg(price) FILTER (WHERE is_prev) AS prev_avg
  FROM r GROUP BY series_id
)
SELECT series_id, CAST(cur_avg AS DOUBLE) AS cur_avg, CAST(prev_avg AS DOUBLE) AS prev_avg,
       CAST((cur_avg - prev_avg) / NULLIF(prev_avg, 0) * 100 AS DOUBLE) AS change_pct
FROM a WHERE cur_rows > 0
