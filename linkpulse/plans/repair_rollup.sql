-- Streamed rollup with days 2025-03-01 .. 2025-03-29 replaced by the minute rollup of raw clicks.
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
), s AS (
  SELECT to_timestamp(floor(epoch_us(timestamp) / 60000000) * 60) AS minute, url_id, country_code, device_type,
         browser, referrer, count(*) AS clicks, sum(response_latency_ms) AS latency_sum_ms
  FROM a GROUP BY ALL
), w AS (
  SELECT to_timestamp(floor(epoch_us(timestamp) / 60000000) * 60) AS minute, url_id, country_code, device_type,
         browser, referrer, count(*) AS clicks, sum(response_latency_ms) AS latency_sum_ms
  FROM click_events
  WHERE timestamp >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2025-03-30 00:00:00+00'
  GROUP BY ALL
)
SELECT * FROM s WHERE minute < TIMESTAMPTZ '2025-03-01 00:00:00+00' OR minute >= TIMESTAMPTZ '2025-03-30 00:00:00+00'
UNION ALL SELECT * FROM w
