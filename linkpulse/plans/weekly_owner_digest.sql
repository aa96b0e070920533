-- Every user's week up to 2025-03-30 (epoch 1742774400 to 1743379200) against the seven days before.
WITH c AS (
  SELECT l.user_id, e.url_id, e.country_code, e.referrer, epoch_us(e.timestamp) >= 1742774400000000 AS this_week
  FROM click_events e JOIN links l ON l.id = e.url_id
  WHERE l.deleted_date IS NULL AND l.user_id IS NOT NULL
    AND epoch_us(e.timestamp) >= 1742169600000000 AND epoch_us(e.timestamp) < 1743379200000000
), w AS (
  SELECT * FROM c WHERE this_week
), top_link AS (
  SELECT user_id, url_id FROM w GROUP BY user_id, url_id
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, url_id) = 1
), top_country AS (
  SELECT user_id, country_code FROM w WHERE country_code <> '' GROUP BY user_id, country_code
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, country_code) = 1
), top_referrer AS (
  SELECT user_id, referrer FROM w WHERE referrer IS NOT NULL GROUP BY user_id, referrer
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, referrer) = 1
), totals AS (
  SELECT user_id, count(*) FILTER (WHERE this_week) AS clicks, count(*) FILTER (WHERE NOT this_week) AS previous
  FROM c GROUP BY user_id
), kept AS (
  SELECT user_id,
         count(*) FILTER (WHERE epoch_us(created_date) >= 1742774400000000
                            AND epoch_us(created_date) < 1743379200000000) AS new_links,
         count(*) FILTER (WHERE epoch_us(expiry_date) >= 1743379200000000
                            AND epoch_us(expiry_date) < 1743984000000000) AS expiring_links
  FROM links WHERE deleted_date IS NULL GROUP BY user_id
)
SELECT u.id AS user_id, coalesce(t.clicks, 0) AS clicks, coalesce(t.previous, 0) AS previous_clicks,
       CASE WHEN t.previous > 0 THEN 100.0::DOUBLE * (t.clicks - t.previous) / t.previous END AS change_pct,
       coalesce(k.new_links, 0) AS new_links, coalesce(k.expiring_links, 0) AS expiring_links,
       l.url_id AS top_url_id, co.country_code AS top_country, r.referrer AS top_referrer
FROM users u LEFT JOIN totals t ON t.user_id = u.id LEFT JOIN kept k ON k.user_id = u.id
LEFT JOIN top_link l ON l.user_id = u.id LEFT JOIN top_country co ON co.user_id = u.id
LEFT JOIN top_referrer r ON r.user_id = u.id
