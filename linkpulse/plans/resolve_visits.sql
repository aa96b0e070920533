-- Redirect outcome and location of every distinct visit, judged at the visit's own time.
WITH v AS (
  SELECT DISTINCT ON (visit_id) * FROM visits
), j AS (
  SELECT v.visit_id, v.short_url,
         coalesce(lower(v.purpose) = 'prefetch', false) OR coalesce(lower(v.x_moz) = 'prefetch', false)
           OR coalesce(starts_with(lower(v.sec_purpose), 'prefetch'), false) AS prefetch,
         l.id IS NOT NULL AND l.created_date <= v.timestamp
           AND (l.deleted_date IS NULL OR l.deleted_date > v.timestamp) AS exists_then,
         l.id, l.user_id, l.disabled, l.expiry_date <= v.timestamp AS expired, l.is_protected, l.destination_url
  FROM v LEFT JOIN links l ON l.short_url = v.short_url
), o AS (
  SELECT *, CASE WHEN prefetch THEN 'PREFETCH'
                 WHEN NOT exists_then OR disabled THEN 'NOT_FOUND'
                 WHEN coalesce(expired, false) THEN 'EXPIRED'
                 WHEN is_protected THEN 'PASSWORD'
                 ELSE 'REDIRECT' END AS outcome
  FROM j
)
SELECT visit_id, outcome,
       CASE outcome WHEN 'PREFETCH' THEN NULL
                    WHEN 'NOT_FOUND' THEN 'https://app.example/not-found-url'
                    WHEN 'EXPIRED' THEN 'https://app.example/expired'
                    WHEN 'PASSWORD' THEN 'https://app.example/' || short_url || '/password'
                    ELSE destination_url END AS location,
       CASE WHEN outcome IN ('PASSWORD', 'REDIRECT') THEN id END AS url_id,
       CASE WHEN outcome IN ('PASSWORD', 'REDIRECT') THEN user_id END AS user_id
FROM o
