-- Per user: live, active, expired and protected links and pages of 10, at epoch 1743379170.
WITH c AS (
  SELECT user_id, count(*) AS total,
         count(*) FILTER (WHERE expiry_date IS NULL OR epoch(expiry_date) > 1743379170) AS active,
         count(*) FILTER (WHERE expiry_date IS NOT NULL AND epoch(expiry_date) <= 1743379170) AS expired,
         count(*) FILTER (WHERE is_protected) AS protected
  FROM links WHERE deleted_date IS NULL AND user_id IS NOT NULL GROUP BY user_id
)
SELECT u.id AS user_id, CAST(coalesce(total, 0) AS BIGINT) AS total, CAST(coalesce(active, 0) AS BIGINT) AS active,
       CAST(coalesce(expired, 0) AS BIGINT) AS expired, CAST(coalesce(protected, 0) AS BIGINT) AS protected,
       CAST(ceil(coalesce(total, 0) / 10.0) AS BIGINT) AS total_pages
FROM users u LEFT JOIN c ON c.user_id = u.id
