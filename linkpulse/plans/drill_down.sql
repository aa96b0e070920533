-- Clicks per owner by country, device and latency band for 4h, 3d and today windows ending at epoch 1743379170.
WITH w AS (
  SELECT * FROM (VALUES ('4h', 1743379170 - 4 * 3600), ('3d', 1743379170 - 3 * 86400),
                        ('today', 1743292800)) t("window", start_s)
), c AS (
  SELECT l.user_id, e.country_code, e.device_type, epoch_us(e.timestamp) / 1e6 AS ts_s,
         CASE WHEN e.response_latency_ms < 10 THEN '<10' WHEN e.response_latency_ms < 25 THEN '10-25'
              WHEN e.response_latency_ms < 50 THEN '25-50' WHEN e.response_latency_ms < 100 THEN '50-100'
              WHEN e.response_latency_ms < 200 THEN '100-200' ELSE '>=200' END AS latency_band
  FROM click_events e JOIN links l ON l.id = e.url_id
  WHERE l.deleted_date IS NULL AND l.user_id IS NOT NULL
)
SELECT c.user_id, w."window", c.country_code, c.device_type, c.latency_band, count(*) AS clicks
FROM c JOIN w ON c.ts_s >= w.start_s AND c.ts_s <= 1743379170
GROUP BY ALL
