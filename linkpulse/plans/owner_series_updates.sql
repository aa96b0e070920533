-- Clicks that each owner minute gained per five-minute interval of receipt, with the total by then.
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
), g AS (
  SELECT l.user_id, date_trunc('minute', a.timestamp) AS minute,
         make_timestamp(CAST((floor(epoch_us(a.received_at) / 300000000) + 1) * 300000000 AS BIGINT)) AS refresh_at,
         count(*) AS new_clicks
  FROM a JOIN links l ON l.id = a.url_id
  WHERE l.deleted_date IS NULL AND l.user_id IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT user_id, minute, refresh_at, new_clicks,
       CAST(sum(new_clicks) OVER (PARTITION BY user_id, minute ORDER BY refresh_at NULLS LAST) AS BIGINT) AS clicks
FROM g
