-- First page (10 rows) of every owner's live links, newest first, ties by id.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_date DESC, id) - 1 AS position
  FROM links WHERE deleted_date IS NULL AND user_id IS NOT NULL
)
SELECT user_id, CAST(position AS INTEGER) AS position, id AS url_id, 'https://s.example/' || short_url AS full_url,
       destination_url, created_date, expiry_date, is_protected
FROM r WHERE position < 10
