-- Arrival lag of accepted click messages per UTC event day.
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
), l AS (
  SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(timestamp) / 86400000000) AS INTEGER)) AS event_day,
         (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS lag
  FROM a
)
SELECT event_day, count(*) AS messages, count(*) FILTER (WHERE lag > 600) AS late_over_10m,
       count(*) FILTER (WHERE lag > 3600) AS late_over_1h, count(*) FILTER (WHERE lag > 86400) AS late_over_1d,
       count(*) FILTER (WHERE lag < 0) AS early, max(lag) AS max_lag_seconds
FROM l GROUP BY 1
