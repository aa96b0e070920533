-- Every live link with status, all-time clicks and last-seven-day clicks at epoch 1743379170.
WITH c AS (
  SELECT url_id, count(*) AS total_clicks,
         count(*) FILTER (WHERE floor(epoch_us(timestamp) / 60000000) * 60 >= 1743379170 - 7 * 86400) AS clicks_7d
  FROM click_events GROUP BY url_id
)
SELECT l.id AS url_id, l.user_id, l.short_url,
       CASE WHEN l.deleted_date IS NOT NULL OR l.disabled THEN 'NOT_FOUND'
            WHEN l.expiry_date IS NOT NULL AND epoch(l.expiry_date) <= 1743379170 THEN 'EXPIRED'
            ELSE 'ACTIVE' END AS status,
       CAST(coalesce(c.total_clicks, 0) AS BIGINT) AS total_clicks, CAST(coalesce(c.clicks_7d, 0) AS BIGINT) AS clicks_7d
FROM links l LEFT JOIN c ON c.url_id = l.id
WHERE l.deleted_date IS NULL
