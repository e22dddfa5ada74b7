-- Daily mean, max and min at five decimals and the hours of the extremes,
-- per series and date of the stored prices. The mean is rounded half away
-- from zero on exact integer arithmetic (prices have five decimals).
WITH agg AS (
  SELECT series_id, fecha AS price_date,
         sum(CAST(precio_kwh * 100000 AS BIGINT)) AS s5,
         count(precio_kwh) AS n,
         max(precio_kwh) AS max_price,
         min(precio_kwh) AS min_price,
         first(hora ORDER BY precio_kwh DESC, hora ASC) AS peak_hour,
         first(hora ORDER BY precio_kwh ASC, hora ASC) AS valley_hour
  FROM stored_prices
  GROUP BY series_id, fecha
)
SELECT series_id,
       CAST(price_date AS DATE) AS price_date,
       CAST(CAST(sign(s5) * ((2 * abs(s5) + n) // (2 * n)) AS DECIMAL(18, 0))
            * CAST(0.00001 AS DECIMAL(10, 5)) AS DECIMAL(10, 5)) AS avg_price,
       CAST(max_price AS DECIMAL(10, 5)) AS max_price,
       CAST(min_price AS DECIMAL(10, 5)) AS min_price,
       CAST(peak_hour AS INTEGER) AS peak_hour,
       CAST(valley_hour AS INTEGER) AS valley_hour
FROM agg
