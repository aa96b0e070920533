-- Links and clicks that name each deleted user.
WITH clicks AS (
  SELECT user_id FROM click_events UNION ALL SELECT user_id FROM logged_clicks
)
SELECT u.id AS user_id,
       (SELECT count(*) FROM links l WHERE l.user_id = u.id) AS links,
       (SELECT count(*) FROM links l WHERE l.created_by = u.subject OR l.updated_by = u.subject) AS audit_links,
       (SELECT count(*) FROM clicks c WHERE c.user_id = u.id) AS clicks
FROM users u WHERE u.deleted_date IS NOT NULL
