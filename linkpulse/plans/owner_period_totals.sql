-- Total in-period clicks and clicked live links per user and period, at epoch 1743379170.
WITH p AS (
  SELECT period, 1743379170 - lookback AS start_s
  FROM (VALUES ('1h', 3600), ('6h', 21600), ('1d', 86400), ('7d', 604800), ('30d', 2592000)) t(period, lookback)
), c AS (
  SELECT l.user_id, e.url_id, floor(epoch_us(e.timestamp) / 60000000) * 60 AS minute_s
  FROM click_events e JOIN links l ON l.id = e.url_id
  WHERE l.deleted_date IS NULL AND l.user_id IS NOT NULL
), agg AS (
  SELECT c.user_id, p.period, count(*) AS total_clicks, count(DISTINCT c.url_id) AS links_clicked
  FROM c JOIN p ON c.minute_s >= p.start_s
  GROUP BY 1, 2
)
SELECT u.id AS user_id, p.period, CAST(coalesce(a.total_clicks, 0) AS BIGINT) AS total_clicks,
       CAST(coalesce(a.links_clicked, 0) AS BIGINT) AS links_clicked
FROM users u CROSS JOIN p LEFT JOIN agg a ON a.user_id = u.id AND a.period = p.period
