-- Distinct visits per UTC day, outcome and reached link.
WITH v AS (
  SELECT DISTINCT ON (visit_id) * FROM visits
), j AS (
  SELECT v.visit_id, v.timestamp,
         coalesce(lower(v.purpose) = 'prefetch', false) OR coalesce(lower(v.x_moz) = 'prefetch', false)
           OR coalesce(starts_with(lower(v.sec_purpose), 'prefetch'), false) AS prefetch,
         l.id IS NOT NULL AND l.created_date <= v.timestamp
           AND (l.deleted_date IS NULL OR l.deleted_date > v.timestamp) AS exists_then,
         l.id, l.disabled, l.expiry_date <= v.timestamp AS expired, l.is_protected
  FROM v LEFT JOIN links l ON l.short_url = v.short_url
), o AS (
  SELECT *, CASE WHEN prefetch THEN 'PREFETCH'
                 WHEN NOT exists_then OR disabled THEN 'NOT_FOUND'
                 WHEN coalesce(expired, false) THEN 'EXPIRED'
                 WHEN is_protected THEN 'PASSWORD'
                 ELSE 'REDIRECT' END AS outcome
  FROM j
)
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(timestamp) / 86400000000) AS INTEGER) AS visit_day, outcome,
       CASE WHEN outcome IN ('PASSWORD', 'REDIRECT') THEN id END AS url_id, count(*) AS visits
FROM o GROUP BY ALL
