-- Expected and present hours, gaps, repeated rows and null prices for every date of a series' span.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price
  FROM price_history WHERE fecha IS NOT NULL
), daily AS (
  SELECT series_id, price_date, count(*) AS n, count(*) FILTER (WHERE price IS NULL) AS nulls,
         count(DISTINCT CASE WHEN price_hour BETWEEN 0 AND 23 THEN price_hour END) AS present
  FROM h GROUP BY series_id, price_date
), dates AS (
  SELECT series_id, CAST(unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY)) AS DATE) AS price_date
  FROM daily GROUP BY series_id
), clock AS (
  -- The clock changes on the last Sunday of March and of October.
  SELECT *, CASE WHEN price_date <> last_day(price_date) - CAST(dayofweek(last_day(price_date)) AS INTEGER) THEN 24
                 WHEN month(price_date) = 3 THEN 23 WHEN month(price_date) = 10 THEN 25 ELSE 24 END AS expected
  FROM dates
)
SELECT c.series_id, c.price_date, CAST(coalesce(n, 0) AS BIGINT) AS row_count,
       CAST(expected AS INTEGER) AS expected_hours, CAST(coalesce(present, 0) AS BIGINT) AS hours_present,
       CAST(greatest(least(expected, 24) - coalesce(present, 0), 0) AS INTEGER) AS missing_hours,
       CAST(greatest(coalesce(n, 0) - coalesce(present, 0) - greatest(expected - 24, 0), 0) AS BIGINT) AS repeated_rows,
       CAST(coalesce(nulls, 0) AS BIGINT) AS null_prices
FROM clock c LEFT JOIN daily d ON d.series_id IS NOT DISTINCT FROM c.series_id AND d.price_date = c.price_date
