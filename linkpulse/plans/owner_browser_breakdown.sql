-- Clicks and share by browser over each owner's live links, per period, at epoch 1743379170.
WITH p AS (
  SELECT period, 1743379170 - lookback AS start_s
  FROM (VALUES ('1h', 3600), ('6h', 21600), ('1d', 86400), ('7d', 604800), ('30d', 2592000)) t(period, lookback)
), c AS (
  SELECT l.user_id, e.browser AS label, floor(epoch_us(e.timestamp) / 60000000) * 60 AS minute_s
  FROM click_events e JOIN links l ON l.id = e.url_id
  WHERE l.deleted_date IS NULL AND l.user_id IS NOT NULL
), agg AS (
  SELECT c.user_id, p.period, c.label, count(*) AS clicks
  FROM c JOIN p ON c.minute_s >= p.start_s
  GROUP BY 1, 2, 3
)
SELECT user_id, period, label, CAST(clicks AS BIGINT) AS clicks,
       CAST(sum(clicks) OVER (PARTITION BY user_id, period) AS BIGINT) AS total_clicks,
       floor(1000.0 * clicks / sum(clicks) OVER (PARTITION BY user_id, period) + 0.5) / 10 AS percentage
FROM agg
