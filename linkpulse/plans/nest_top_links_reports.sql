-- Each owner's top links and their series packed as one nested row per period, at epoch 1743379170.
WITH tls AS (
  WITH p AS (
    SELECT period, lookback, step,
           1743379170 - lookback AS start_s,
           CAST(floor((1743379170 - lookback) / step) * step AS BIGINT) AS first_b,
           CAST(floor(1743379170 / step) * step AS BIGINT) AS last_b
    FROM (VALUES ('1h', 3600, 60), ('6h', 21600, 900), ('1d', 86400, 3600),
                 ('7d', 604800, 3600), ('30d', 2592000, 86400)) t(period, lookback, step)
  ), c AS (
    SELECT l.user_id, e.url_id, floor(epoch_us(e.timestamp) / 60000000) * 60 AS minute_s
    FROM click_events e JOIN links l ON l.id = e.url_id
    WHERE l.deleted_date IS NULL AND l.user_id IS NOT NULL
  ), tot AS (
    SELECT c.user_id, p.period, c.url_id, count(*) AS total_clicks
    FROM c JOIN p ON c.minute_s >= p.start_s GROUP BY 1, 2, 3
  ), top AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY user_id, period ORDER BY total_clicks DESC, url_id) AS rk FROM tot)
    WHERE rk <= 5
  ), agg AS (
    SELECT c.url_id, p.period, CAST(floor(c.minute_s / p.step) * p.step AS BIGINT) AS b, count(*) AS clicks
    FROM c JOIN p ON c.minute_s >= p.start_s GROUP BY 1, 2, 3
  ), spine AS (
    SELECT t.*, unnest(generate_series(p.first_b, p.last_b, p.step)) AS b
    FROM top t JOIN p ON p.period = t.period
  )
  SELECT s.user_id, s.period, CAST(s.rk AS INTEGER) AS rank, s.url_id, 'https://s.example/' || l.short_url AS full_url,
         CAST(s.total_clicks AS BIGINT) AS total_clicks, to_timestamp(s.b) AS bucket,
         CAST(coalesce(a.clicks, 0) AS BIGINT) AS clicks
  FROM spine s JOIN links l ON l.id = s.url_id
  LEFT JOIN agg a ON a.url_id = s.url_id AND a.period = s.period AND a.b = s.b
), per_link AS (
  SELECT user_id, period, rank, full_url, total_clicks,
         list({'timestamp': bucket, 'clicks': clicks} ORDER BY bucket) AS timeseries
  FROM tls GROUP BY user_id, period, rank, full_url, total_clicks
), nested AS (
  SELECT user_id, period,
         list({'short_url': full_url, 'total_clicks': total_clicks, 'timeseries': timeseries} ORDER BY rank) AS urls
  FROM per_link GROUP BY user_id, period
), grid AS (
  SELECT u.id AS user_id, p.period
  FROM users u CROSS JOIN (VALUES ('1h'), ('6h'), ('1d'), ('7d'), ('30d')) p(period)
)
SELECT g.user_id, g.period,
       CASE g.period WHEN '1h' THEN 'minute' WHEN '6h' THEN 'fifteen_minutes' WHEN '30d' THEN 'day'
                     ELSE 'hour' END AS bucket_label,
       coalesce(n.urls, []) AS urls
FROM grid g LEFT JOIN nested n ON n.user_id = g.user_id AND n.period = g.period
