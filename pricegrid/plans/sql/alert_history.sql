-- The insight rules for the 31 days up to every date, joined into alerts.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS d, hora,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS p FROM price_history
), cal AS (
  SELECT series_id, CAST(unnest(generate_series(CAST(min(d) AS TIMESTAMP), CAST(max(d) AS TIMESTAMP),
                                                INTERVAL 1 DAY)) AS DATE) AS day
  FROM h GROUP BY series_id
), m AS (
  SELECT c.series_id, c.day, count(*) FILTER (WHERE h.d >= c.day - 30) AS cur_rows,
         count(*) FILTER (WHERE h.d < c.day - 30) AS prev_rows,
         avg(p) FILTER (WHERE h.d >= c.day - 30) AS cur, avg(p) FILTER (WHERE h.d < c.day - 30) AS prev,
         stddev_samp(p) FILTER (WHERE h.d >= c.day - 30) AS sd,
         count(*) FILTER (WHERE h.d >= c.day - 30 AND p > 150) AS high,
         avg(p) FILTER (WHERE h.d >= c.day - 30 AND hora BETWEEN 0 AND 7) AS b1,
         avg(p) FILTER (WHERE h.d >= c.day - 30 AND hora BETWEEN 8 AND 17) AS b2,
         avg(p) FILTER (WHERE h.d >= c.day - 30 AND hora BETWEEN 18 AND 23) AS b3
  FROM cal c JOIN h ON h.series_id = c.series_id AND h.d BETWEEN c.day - 60 AND c.day
  GROUP BY ALL
), x AS (
  SELECT series_id, day, CASE WHEN prev_rows > 0 THEN (cur - prev) / nullif(prev, 0) * 100 END AS change,
         sd / nullif(cur, 0) * 100 AS vol, 100.0 * high / cur_rows AS high,
         (greatest(b1, b2, b3) - least(b1, b2, b3)) / nullif(least(b1, b2, b3), 0) * 100 AS spread
  FROM m WHERE cur_rows > 0
), f AS (
  SELECT series_id, day, 'trend_up' AS code, change AS metric FROM x WHERE change > 5
  UNION ALL SELECT series_id, day, 'trend_down', -change FROM x WHERE change < -5
  UNION ALL SELECT series_id, day, 'high_volatility', vol FROM x WHERE vol > 30
  UNION ALL SELECT series_id, day, 'high_price_risk', high FROM x WHERE high > 20
  UNION ALL SELECT series_id, day, 'band_dispersion', spread FROM x WHERE spread > 30
), r AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY series_id, code ORDER BY day) AS INTEGER) AS run FROM f
)
SELECT series_id, code, min(day) AS first_date, max(day) AS last_date, CAST(count(*) AS INTEGER) AS days,
       max(metric) AS peak_metric
FROM r GROUP BY series_id, code, run
