-- Streamed rollup against a raw recount per (minute, link, country, browser) on 2025-03-01 .. 2025-03-29.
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
), r AS (
  SELECT to_timestamp(floor(epoch_us(timestamp) / 60000000) * 60) AS minute, url_id, country_code, browser,
         count(*) AS rollup_clicks
  FROM a WHERE timestamp >= TIMESTAMP '2025-03-01' AND timestamp < TIMESTAMP '2025-03-30' GROUP BY ALL
), w AS (
  SELECT to_timestamp(floor(epoch_us(timestamp) / 60000000) * 60) AS minute, url_id, country_code, browser,
         count(*) AS raw_clicks
  FROM click_events WHERE timestamp >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2025-03-30 00:00:00+00'
  GROUP BY ALL
), j AS (
  SELECT coalesce(r.minute, w.minute) AS minute, coalesce(r.url_id, w.url_id) AS url_id,
         coalesce(r.country_code, w.country_code) AS country_code, coalesce(r.browser, w.browser) AS browser,
         CAST(r.rollup_clicks AS BIGINT) AS rollup_clicks, CAST(w.raw_clicks AS BIGINT) AS raw_clicks
  FROM r FULL JOIN w ON r.minute = w.minute AND r.url_id = w.url_id AND r.country_code = w.country_code
                     AND r.browser = w.browser
)
SELECT *, CASE WHEN rollup_clicks IS NULL THEN 'missing_in_rollup' WHEN raw_clicks IS NULL THEN 'missing_in_raw'
               ELSE 'drift' END AS status
FROM j
WHERE rollup_clicks IS NULL OR raw_clicks IS NULL OR abs(rollup_clicks - raw_clicks) > 0.001 * raw_clicks
