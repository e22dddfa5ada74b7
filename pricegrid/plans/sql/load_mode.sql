-- Initial backfill or daily update per insert-only series by stored row count.
WITH counts AS (
  SELECT series_id, count(*) AS n FROM price_history GROUP BY series_id
)
SELECT s.series_id,
       CAST(coalesce(c.n, 0) AS BIGINT) AS stored_rows,
       CASE WHEN coalesce(c.n, 0) < 100 THEN 'initial' ELSE 'daily' END AS mode
FROM price_series s
LEFT JOIN counts c ON c.series_id = s.series_id
WHERE s.write_policy = 'insert_only'
