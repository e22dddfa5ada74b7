-- Ranges of at most 91 dates over the gaps in the stored hours of insert-only series.
WITH days AS (
  SELECT series_id, CAST(unnest(generate_series(CAST(active_from AS TIMESTAMP),
           CAST(least(coalesce(active_to, DATE '2024-12-31'), DATE '2024-12-31') AS TIMESTAMP),
           INTERVAL 1 DAY)) AS DATE) AS d
  FROM price_series WHERE write_policy = 'insert_only'
), due AS (
  SELECT series_id, d, h FROM days, range(24) AS r(h)
  WHERE NOT (h = 2 AND month(d) = 3 AND month(d + 7) = 4 AND isodow(d) = 7)
), gone AS (
  SELECT due.series_id, d, count(*) AS missing FROM due
  WHERE NOT EXISTS (SELECT 1 FROM price_history p WHERE p.series_id = due.series_id
                    AND CAST(p.fecha AS DATE) = due.d AND p.hora = due.h)
  GROUP BY ALL
), runs AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY series_id ORDER BY d) AS INTEGER) AS run FROM gone
), parts AS (
  SELECT *, (row_number() OVER (PARTITION BY series_id, run ORDER BY d) - 1) // 91 AS part FROM runs
)
SELECT series_id, min(d) AS range_start, max(d) AS range_end, CAST(sum(missing) AS BIGINT) AS missing_hours
FROM parts GROUP BY series_id, run, part
