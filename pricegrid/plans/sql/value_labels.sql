-- Display labels of the hourly profile and the hourly risk of the stored span.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
), span AS (SELECT min(price_date) AS lo, max(price_date) AS hi FROM h),
per AS (SELECT lo AS cs, hi AS ce, CAST(lo - CAST(hi - lo AS INTEGER) AS DATE) AS ps, CAST(lo - 1 AS DATE) AS pe FROM span),
r AS (
  SELECT h.*, h.price_date BETWEEN per.cs AND per.ce AS is_cur, h.price_date BETWEEN per.ps AND per.pe AS is_prev
  FROM h, per
), p AS (SELECT series_id, price_hour, avg(price) AS a FROM h GROUP BY series_id, price_hour),
k AS (SELECT series_id, price_hour, 100.0 * count(*) / (SELECT hi - lo + 1 FROM span) AS rp
      FROM h WHERE price > 150 GROUP BY series_id, price_hour)
SELECT p.series_id, CAST(p.price_hour AS INTEGER) AS price_hour,
       lpad(CAST(p.price_hour AS VARCHAR), 2, '0') || ':00' AS hour_label,
       CAST(CAST(CAST(p.a AS VARCHAR) AS DECIMAL(38, 2)) AS VARCHAR) AS avg_label,
       CAST(CAST(CAST(k.rp AS VARCHAR) AS DECIMAL(38, 1)) AS VARCHAR) AS risk_label
FROM p LEFT JOIN k ON k.series_id = p.series_id AND k.price_hour = p.price_hour
