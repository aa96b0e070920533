-- Each owner's five most-clicked live links per period (ties by url_id), at epoch 1743379170.
WITH p AS (
  SELECT period, 1743379170 - lookback AS start_s
  FROM (VALUES ('1h', 3600), ('6h', 21600), ('1d', 86400), ('7d', 604800), ('30d', 2592000)) t(period, lookback)
), c AS (
  SELECT l.user_id, e.url_id, floor(epoch_us(e.timestamp) / 60000000) * 60 AS minute_s
  FROM click_events e JOIN links l ON l.id = e.url_id
  WHERE l.deleted_date IS NULL AND l.user_id IS NOT NULL
), agg AS (
  SELECT c.user_id, p.period, c.url_id, count(*) AS total_clicks
  FROM c JOIN p ON c.minute_s >= p.start_s
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, period ORDER BY total_clicks DESC, url_id) AS rk FROM agg
)
SELECT user_id, period, CAST(rk AS INTEGER) AS rank, url_id, CAST(total_clicks AS BIGINT) AS total_clicks
FROM ranked WHERE rk <= 5
