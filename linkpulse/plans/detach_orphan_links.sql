-- Links with owners that no longer exist detached.
SELECT l.id, CASE WHEN u.id IS NULL THEN NULL ELSE l.user_id END AS user_id,
       l.user_id IS NOT NULL AND u.id IS NULL AS detached
FROM links l LEFT JOIN (SELECT DISTINCT id FROM users) u ON u.id = l.user_id
