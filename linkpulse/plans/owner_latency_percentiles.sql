-- Exact latency percentiles of each owner's in-period clicks on live links, at epoch 1743379170.
WITH p AS (
  SELECT period, 1743379170 - lookback AS start_s
  FROM (VALUES ('1h', 3600), ('6h', 21600), ('1d', 86400), ('7d', 604800), ('30d', 2592000)) t(period, lookback)
), c AS (
  SELECT l.user_id, e.response_latency_ms AS lat, floor(epoch_us(e.timestamp) / 60000000) * 60 AS minute_s
  FROM click_events e JOIN links l ON l.id = e.url_id
  WHERE l.deleted_date IS NULL AND l.user_id IS NOT NULL
)
SELECT c.user_id, p.period, count(*) AS clicks, quantile_cont(lat, 0.5) AS p50, quantile_cont(lat, 0.95) AS p95,
       quantile_cont(lat, 0.99) AS p99
FROM c JOIN p ON c.minute_s >= p.start_s
GROUP BY 1, 2
