-- Gap-free series of each granted ask's link at epoch 1743379170.
WITH p AS (
  SELECT period, lookback, step,
         1743379170 - lookback AS start_s,
         CAST(floor((1743379170 - lookback) / step) * step AS BIGINT) AS first_b,
         CAST(floor(1743379170 / step) * step AS BIGINT) AS last_b
  FROM (VALUES ('1h', 3600, 60), ('6h', 21600, 900), ('1d', 86400, 3600),
               ('7d', 604800, 3600), ('30d', 2592000, 86400)) t(period, lookback, step)
), granted AS (
  SELECT a.request_id, l.id AS url_id
  FROM link_asks a JOIN links l ON l.short_url = a.short_url
  WHERE l.deleted_date IS NULL AND l.user_id = a.user_id
), agg AS (
  SELECT e.url_id, p.period,
         CAST(floor(floor(epoch_us(e.timestamp) / 60000000) * 60 / p.step) * p.step AS BIGINT) AS b,
         count(*) AS clicks
  FROM click_events e JOIN p ON floor(epoch_us(e.timestamp) / 60000000) * 60 >= p.start_s
  GROUP BY 1, 2, 3
), spine AS (
  SELECT g.request_id, g.url_id, p.period, unnest(generate_series(p.first_b, p.last_b, p.step)) AS b
  FROM granted g CROSS JOIN p
)
SELECT s.request_id, s.url_id, s.period, to_timestamp(s.b) AS bucket, CAST(coalesce(a.clicks, 0) AS BIGINT) AS clicks
FROM spine s LEFT JOIN agg a ON a.url_id = s.url_id AND a.period = s.period AND a.b = s.b
