-- Thirty equal price bins per series from its lowest to highest price.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
), b AS (SELECT series_id, min(price) AS lo, max(price) AS hi FROM h WHERE price IS NOT NULL GROUP BY series_id),
x AS (
  SELECT h.series_id, b.lo, b.hi, (b.hi - b.lo) / 30.0 AS w,
         CASE WHEN b.hi = b.lo THEN 1
              ELSE least(CAST(floor((h.price - b.lo) / ((b.hi - b.lo) / 30.0)) AS BIGINT) + 1, 30) END AS bin
  FROM h JOIN b ON b.series_id = h.series_id WHERE h.price IS NOT NULL
)
SELECT series_id, CAST(bin AS INTEGER) AS bin, CAST(lo + (bin - 1) * w AS DOUBLE) AS bin_low,
       CAST(lo + bin * w AS DOUBLE) AS bin_high, CAST(count(*) AS BIGINT) AS hours
FROM x GROUP BY series_id, bin, lo, w
