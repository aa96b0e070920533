-- Status of every link at 2025-03-30 23:59:30 UTC.
SELECT id, short_url,
       CASE WHEN deleted_date IS NOT NULL OR disabled THEN 'NOT_FOUND'
            WHEN expiry_date IS NOT NULL AND epoch(expiry_date) <= 1743379170 THEN 'EXPIRED'
            ELSE 'ACTIVE' END AS status
FROM links
