-- Owner click series at 2025-03-15 12:00:00 UTC (epoch 1742040000), clicks after that instant excluded.
WITH p AS (
  SELECT period, lookback, step,
         1742040000 - lookback AS start_s,
         CAST(floor((1742040000 - lookback) / step) * step AS BIGINT) AS first_b,
         CAST(floor(1742040000 / step) * step AS BIGINT) AS last_b
  FROM (VALUES ('1h', 3600, 60), ('6h', 21600, 900), ('1d', 86400, 3600),
               ('7d', 604800, 3600), ('30d', 2592000, 86400)) t(period, lookback, step)
), c AS (
  SELECT l.user_id, floor(epoch_us(e.timestamp) / 60000000) * 60 AS minute_s
  FROM click_events e JOIN links l ON l.id = e.url_id
  WHERE l.deleted_date IS NULL AND l.user_id IS NOT NULL AND epoch_us(e.timestamp) <= 1742040000000000
), agg AS (
  SELECT c.user_id, p.period, CAST(floor(c.minute_s / p.step) * p.step AS BIGINT) AS b, count(*) AS clicks
  FROM c JOIN p ON c.minute_s >= p.start_s
  GROUP BY 1, 2, 3
), spine AS (
  SELECT u.id AS user_id, p.period, unnest(generate_series(p.first_b, p.last_b, p.step)) AS b
  FROM users u CROSS JOIN p
)
SELECT s.user_id, s.period, to_timestamp(s.b) AS bucket, CAST(coalesce(a.clicks, 0) AS BIGINT) AS clicks
FROM spine s LEFT JOIN agg a ON a.user_id = s.user_id AND a.period = s.period AND a.b = s.b
