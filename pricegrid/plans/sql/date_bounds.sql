-- First and last stored date, distinct dates and rows per series of the history.
SELECT series_id,
       min(CAST(fecha AS DATE)) AS first_date,
       max(CAST(fecha AS DATE)) AS last_date,
       CAST(count(DISTINCT CAST(fecha AS DATE)) AS BIGINT) AS days_covered,
       CAST(count(*) AS BIGINT) AS row_count
FROM price_history
GROUP BY series_id
