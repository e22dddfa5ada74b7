-- One row per element of indicator.values of each parsable status-200 response.
WITH r AS (
  SELECT *, json_extract(body, '$.indicator.values[*]') AS vals
  FROM api_responses WHERE http_status = 200 AND coalesce(json_valid(body), false) AND (TRUE)
), e AS (
  SELECT response_id, series_id, request_kind, range_start, range_end, requested_at, vals,
         unnest(range(CAST(len(vals) AS BIGINT))) AS i
  FROM r
), o AS (
  SELECT response_id, series_id, request_kind, range_start, range_end, requested_at,
         CAST(i AS INTEGER) AS value_index,
         vals[i + 1]->>'datetime' AS datetime,
         TRY_CAST(vals[i + 1]->>'value' AS DOUBLE) AS value,
         TRY_CAST(vals[i + 1]->>'price' AS DOUBLE) AS price,
         TRY_CAST(vals[i + 1]->>'geo_id' AS INTEGER) AS geo_id
  FROM e
), f AS (
  SELECT o.*, bool_or(value IS NOT NULL) OVER (PARTITION BY response_id) AS has_value,
         bool_or(geo_id IS NOT NULL) OVER (PARTITION BY response_id) AS has_geo,
         CASE WHEN regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') AND CAST(substr(datetime, 12, 2) AS INTEGER) <= 23 THEN TRY_CAST(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS wall_clock
  FROM o
)
SELECT response_id, series_id, value_index, datetime, value, price, geo_id FROM o
