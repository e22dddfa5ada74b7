-- Stored prices after applying every applicable one-day answer of the upsert series.
WITH ch AS (SELECT * FROM (
     SELECT a.*, row_number() OVER (PARTITION BY series_id, range_start
                                    ORDER BY requested_at DESC, response_id DESC) AS rn
     FROM api_responses a WHERE request_kind = 'day' AND series_id IN (SELECT series_id FROM price_series WHERE write_policy = 'upsert')) WHERE rn = 1),
cj AS (
  SELECT ch.*, coalesce(json_valid(body), false) AS ok_json,
         CASE WHEN coalesce(json_valid(body), false) THEN json_extract(body, '$.indicator.values[*]') END AS vals,
         CASE WHEN coalesce(json_valid(body), false) THEN json_type(body, '$.indicator.values') END AS t_vals
  FROM ch
), e AS (
  SELECT response_id, series_id, range_start, vals, unnest(range(CAST(len(vals) AS BIGINT))) AS i
  FROM cj WHERE http_status = 200 AND ok_json
), o AS (
  SELECT response_id, series_id, range_start, CAST(i AS INTEGER) AS value_index,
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
), g AS (
  SELECT f.*, (NOT has_geo OR coalesce(f.geo_id = s.geo_id, false)) AS own,
         TRY_CAST(CAST(CASE WHEN has_value THEN value ELSE price END AS VARCHAR) AS DECIMAL(10, 5)) AS dec_price
  FROM f LEFT JOIN price_series s ON s.series_id = f.series_id
), bad AS (
  SELECT response_id, count(*) FILTER (WHERE wall_clock IS NULL) AS bad_times,
         count(*) FILTER (WHERE own AND dec_price IS NULL) AS bad_prices
  FROM g GROUP BY response_id
), ok AS (
  SELECT cj.response_id FROM cj LEFT JOIN bad ON bad.response_id = cj.response_id
  WHERE cj.http_status = 200 AND cj.ok_json AND cj.t_vals = 'ARRAY' AND len(cj.vals) > 0
    AND coalesce(bad.bad_times, 0) = 0 AND coalesce(bad.bad_prices, 0) = 0
), rows AS (
  SELECT g.series_id, CAST(wall_clock AS DATE) AS price_date, CAST(hour(wall_clock) AS INTEGER) AS price_hour,
         dec_price AS price, range_start, value_index
  FROM g WHERE own AND response_id IN (SELECT response_id FROM ok)
), b AS (
  SELECT series_id, price_date, price_hour, price, 'EUR/MWh' AS unit FROM (
    SELECT rows.*, row_number() OVER (PARTITION BY series_id, price_date, price_hour
                                      ORDER BY range_start DESC, value_index DESC) AS rn FROM rows)
  WHERE rn = 1
)
SELECT coalesce(s.series_id, b.series_id) AS series_id,
       CAST(coalesce(s.fecha, b.price_date) AS DATE) AS price_date,
       CAST(coalesce(s.hora, b.price_hour) AS INTEGER) AS price_hour,
       CAST(CASE WHEN b.series_id IS NOT NULL THEN b.price ELSE s.precio_kwh END AS DECIMAL(10, 5)) AS price,
       CASE WHEN b.series_id IS NOT NULL THEN b.unit ELSE s.unidad END AS unit,
       CAST(CASE WHEN s.series_id IS NOT NULL THEN s.fecha_creacion
                 ELSE (SELECT max(requested_at) FROM api_responses) END AS TIMESTAMP) AS created_at
FROM stored_prices s
FULL OUTER JOIN b ON s.series_id = b.series_id AND s.fecha = b.price_date AND s.hora = b.price_hour
