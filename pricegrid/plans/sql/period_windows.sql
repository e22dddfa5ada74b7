-- Report, previous, daily and backfill windows per series, as of today.
WITH l AS (SELECT series_id, max(CAST(fecha AS DATE)) AS last_date FROM price_history GROUP BY series_id)
SELECT series_id, last_date,
       CAST(last_date - 30 AS DATE) AS period_start,
       last_date AS period_end,
       CAST(last_date - 60 AS DATE) AS prev_start,
       CAST(last_date - 31 AS DATE) AS prev_end,
       CAST(current_date - 1 AS DATE) AS daily_start,
       CAST(current_date AS DATE) AS daily_end,
       CAST(current_date - 1095 AS DATE) AS backfill_start,
       CAST(current_date AS DATE) AS backfill_end
FROM l
