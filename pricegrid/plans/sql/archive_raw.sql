-- What the raw archive holds: the latest successful answer per series and range.
SELECT series_id, range_start, range_end, response_id, body
FROM (SELECT a.*, row_number() OVER (PARTITION BY series_id, range_start, range_end
                                     ORDER BY requested_at DESC, response_id DESC) AS rn
      FROM api_responses a WHERE http_status = 200) WHERE rn = 1
