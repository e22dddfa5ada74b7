-- Backfill request ranges of at most 91 dates per insert-only series, as of today.
WITH s AS (
  SELECT series_id, CAST(current_date - 1095 AS DATE) AS lo, CAST(current_date AS DATE) AS hi
  FROM price_series WHERE write_policy = 'insert_only'
), r AS (
  SELECT series_id, hi, unnest(generate_series(0, 1095, 91)) AS k, lo FROM s
)
SELECT series_id, CAST(k // 91 + 1 AS INTEGER) AS range_no,
       CAST(lo + CAST(k AS INTEGER) AS DATE) AS range_start,
       CAST(least(lo + CAST(k AS INTEGER) + 90, hi) AS DATE) AS range_end
FROM r
