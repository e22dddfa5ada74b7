-- Backup rows per series of its whole backfill batch, labelled by first and last date.
WITH r AS (
  SELECT *, json_extract(body, '$.indicator.values[*]') AS vals
  FROM (SELECT * FROM (
     SELECT a.*, row_number() OVER (PARTITION BY series_id, range_start, range_end
                                    ORDER BY requested_at DESC, response_id DESC) AS rn
     FROM api_responses a WHERE request_kind = 'backfill') WHERE rn = 1) WHERE http_status = 200 AND coalesce(json_valid(body), false) AND (TRUE)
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
), n AS (
  SELECT f.*, CAST(wall_clock AS DATE) AS price_date, CAST(hour(wall_clock) AS INTEGER) AS price_hour,
         CASE WHEN has_value THEN value ELSE price END AS nprice, 'EUR/MWh' AS unit
  FROM f LEFT JOIN price_series s ON s.series_id = f.series_id
  WHERE (NOT has_geo OR f.geo_id = s.geo_id) AND wall_clock IS NOT NULL
)
, lab AS (SELECT series_id, strftime(min(price_date), '%Y%m%d') AS first_label,
                 strftime(max(price_date), '%Y%m%d') AS last_label FROM n GROUP BY series_id)
SELECT n.series_id, lab.first_label, lab.last_label, n.price_date AS fecha, n.price_hour AS hora,
       n.nprice AS precio_kwh, n.unit AS unidad, strftime(n.price_date, '%Y-%m-%d') AS fecha_str
FROM n JOIN lab ON lab.series_id = n.series_id
