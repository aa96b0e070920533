-- All four breakdowns of each granted ask's link at epoch 1743379170.
WITH p AS (
  SELECT period, 1743379170 - lookback AS start_s
  FROM (VALUES ('1h', 3600), ('6h', 21600), ('1d', 86400), ('7d', 604800), ('30d', 2592000)) t(period, lookback)
), granted AS (
  SELECT a.request_id, l.id AS url_id
  FROM link_asks a JOIN links l ON l.short_url = a.short_url
  WHERE l.deleted_date IS NULL AND l.user_id = a.user_id
), c AS (
  SELECT e.url_id, floor(epoch_us(e.timestamp) / 60000000) * 60 AS minute_s,
         e.device_type, e.country_code, e.browser, e.referrer
  FROM click_events e
), dims AS (
  SELECT url_id, minute_s, 'device' AS dimension, device_type AS label FROM c
  UNION ALL SELECT url_id, minute_s, 'country', country_code FROM c
  UNION ALL SELECT url_id, minute_s, 'browser', browser FROM c
  UNION ALL SELECT url_id, minute_s, 'source', referrer FROM c
), agg AS (
  SELECT d.url_id, p.period, d.dimension, d.label, count(*) AS clicks
  FROM dims d JOIN p ON d.minute_s >= p.start_s
  GROUP BY 1, 2, 3, 4
), shares AS (
  SELECT *, sum(clicks) OVER (PARTITION BY url_id, period, dimension) AS total_clicks FROM agg
)
SELECT g.request_id, g.url_id, s.period, s.dimension, s.label, CAST(s.clicks AS BIGINT) AS clicks,
       CAST(s.total_clicks AS BIGINT) AS total_clicks,
       floor(1000.0 * s.clicks / s.total_clicks + 0.5) / 10 AS percentage
FROM granted g JOIN shares s ON s.url_id = g.url_id
