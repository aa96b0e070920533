-- Each owner's four breakdowns packed as ordered item lists per period, at epoch 1743379170.
WITH p AS (
  SELECT period, 1743379170 - lookback AS start_s
  FROM (VALUES ('1h', 3600), ('6h', 21600), ('1d', 86400), ('7d', 604800), ('30d', 2592000)) t(period, lookback)
), c AS (
  SELECT l.user_id, floor(epoch_us(e.timestamp) / 60000000) * 60 AS minute_s,
         e.device_type, e.country_code, e.browser, e.referrer
  FROM click_events e JOIN links l ON l.id = e.url_id
  WHERE l.deleted_date IS NULL AND l.user_id IS NOT NULL
), dims AS (
  SELECT user_id, minute_s, 'device' AS dimension, device_type AS label FROM c
  UNION ALL SELECT user_id, minute_s, 'country', country_code FROM c
  UNION ALL SELECT user_id, minute_s, 'browser', browser FROM c
  UNION ALL SELECT user_id, minute_s, 'source', referrer FROM c
), agg AS (
  SELECT d.user_id, p.period, d.dimension, d.label, count(*) AS clicks
  FROM dims d JOIN p ON d.minute_s >= p.start_s GROUP BY 1, 2, 3, 4
), shares AS (
  SELECT *, sum(clicks) OVER (PARTITION BY user_id, period, dimension) AS total FROM agg
), items AS (
  SELECT user_id, period, dimension, CAST(max(total) AS BIGINT) AS total_clicks,
         list({'label': label, 'clicks': CAST(clicks AS BIGINT),
               'percentage': floor(1000.0 * clicks / total + 0.5) / 10}
              ORDER BY clicks DESC, label ASC NULLS LAST) AS items
  FROM shares GROUP BY 1, 2, 3
), grid AS (
  SELECT u.id AS user_id, p.period, d.dimension
  FROM users u CROSS JOIN p CROSS JOIN (VALUES ('device'), ('country'), ('browser'), ('source')) d(dimension)
)
SELECT g.user_id, g.period, g.dimension, coalesce(i.total_clicks, 0) AS total_clicks,
       coalesce(i.items, []) AS items
FROM grid g LEFT JOIN items i ON i.user_id = g.user_id AND i.period = g.period AND i.dimension = g.dimension
