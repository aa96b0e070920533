-- Ownership check of each ask against the live link with that exact code.
SELECT a.request_id,
       CASE WHEN l.id IS NOT NULL AND l.deleted_date IS NULL AND l.user_id = a.user_id THEN l.id END AS url_id,
       CASE WHEN l.id IS NULL OR l.deleted_date IS NOT NULL THEN 'ERR-404001'
            WHEN l.user_id IS NULL OR l.user_id <> a.user_id THEN 'ERR-403001' END AS error_code
FROM link_asks a LEFT JOIN links l ON l.short_url = a.short_url
