-- Last-hour minute series per user over streamed clicks on live links, at epoch 1743379170.
WITH d AS (
  SELECT msg_id, received_at, value,
         CASE WHEN NOT coalesce(json_valid(value), false) THEN 'not_json_object'
              WHEN json_type(value) <> 'OBJECT' THEN 'not_json_object'
              WHEN coalesce(json_type(value, '$.eventId'), '') <> 'VARCHAR'
                   OR json_extract_string(value, '$.eventId') = '' THEN 'missing_event_id'
              WHEN coalesce(json_type(value, '$.urlId'), '') NOT IN ('UBIGINT', 'BIGINT') THEN 'missing_url_id'
              WHEN coalesce(json_type(value, '$.timestamp'), '') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'bad_timestamp'
         END AS reason
  FROM click_messages
), a AS (
  SELECT msg_id, received_at,
         json_extract_string(value, '$.eventId') AS event_id,
         CAST(json_extract_string(value, '$.urlId') AS BIGINT) AS url_id,
         coalesce(TRY_CAST(json_extract_string(value, '$.userId') AS BIGINT), 0) AS user_id,
         coalesce(json_extract_string(value, '$.shortUrl'), '') AS short_url,
         make_timestamp(CAST(floor(CAST(regexp_extract(value, '"timestamp"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
                                        AS DECIMAL(38, 9)) * 1000) AS BIGINT) * 1000) AS timestamp,
         coalesce(json_extract_string(value, '$.countryCode'), '') AS country_code,
         coalesce(json_extract_string(value, '$.deviceType'), '') AS device_type,
         coalesce(json_extract_string(value, '$.browser'), '') AS browser,
         json_extract_string(value, '$.referrer') AS referrer,
         coalesce(TRY_CAST(json_extract_string(value, '$.responseLatencyMs') AS BIGINT), 0) AS response_latency_ms
  FROM d WHERE reason IS NULL
), c AS (
  SELECT l.user_id, floor(epoch_us(a.timestamp) / 60000000) * 60 AS minute_s
  FROM a JOIN links l ON l.id = a.url_id
  WHERE l.deleted_date IS NULL AND l.user_id IS NOT NULL
), agg AS (
  SELECT user_id, CAST(minute_s AS BIGINT) AS b, count(*) AS clicks FROM c
  WHERE minute_s >= 1743379170 - 3600 GROUP BY 1, 2
), spine AS (
  SELECT u.id AS user_id, unnest(generate_series(CAST(floor((1743379170 - 3600) / 60) * 60 AS BIGINT),
                                                  CAST(floor(1743379170 / 60) * 60 AS BIGINT), 60)) AS b
  FROM users u
)
SELECT s.user_id, to_timestamp(s.b) AS bucket, CAST(coalesce(agg.clicks, 0) AS BIGINT) AS clicks
FROM spine s LEFT JOIN agg ON agg.user_id = s.user_id AND agg.b = s.b
