-- Delete asks applied in (asked_at, request_id) order as soft deletes.
WITH j AS (
  SELECT a.*, l.id AS url_id, l.user_id AS owner, l.deleted_date
  FROM link_asks a LEFT JOIN links l ON l.short_url = a.short_url
), w AS (
  SELECT url_id, arg_min(request_id, (asked_at, request_id)) AS winner, min((asked_at, request_id)) AS first_key
  FROM j WHERE url_id IS NOT NULL AND deleted_date IS NULL AND owner = user_id GROUP BY url_id
)
SELECT j.request_id, j.url_id,
       CASE WHEN j.url_id IS NULL OR j.deleted_date IS NOT NULL THEN 'ERR-404001'
            WHEN w.winner = j.request_id THEN NULL
            WHEN w.winner IS NOT NULL AND (j.asked_at, j.request_id) > w.first_key THEN 'ERR-404001'
            ELSE 'ERR-403001' END AS error_code,
       CASE WHEN w.winner = j.request_id THEN j.asked_at END AS deleted_date
FROM j LEFT JOIN w ON w.url_id = j.url_id
