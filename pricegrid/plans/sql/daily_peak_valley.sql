-- Dearest and cheapest hour per series and day of the insert-only history;
-- NaN is null, null prices never win, ties go to the earliest hour.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price
  FROM price_history
)
SELECT series_id, price_date,
       CAST(first(price_hour ORDER BY price DESC, price_hour ASC) AS INTEGER) AS peak_hour,
       CAST(max(price) AS DOUBLE) AS peak_price,
       CAST(first(price_hour ORDER BY price ASC, price_hour ASC) AS INTEGER) AS valley_hour,
       CAST(min(price) AS DOUBLE) AS valley_price
FROM h
WHERE price IS NOT NULL
GROUP BY series_id, price_date
