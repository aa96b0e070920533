-- Codes asked for by non-prefetch visits that no link ever had, with a near match.
WITH v AS (
  SELECT DISTINCT ON (visit_id) * FROM visits
), n AS (
  SELECT * FROM v
  WHERE NOT (coalesce(lower(purpose) = 'prefetch', false) OR coalesce(lower(x_moz) = 'prefetch', false)
             OR coalesce(starts_with(lower(sec_purpose), 'prefetch'), false))
    AND short_url NOT IN (SELECT short_url FROM links)
), g AS (
  SELECT short_url, count(*) AS visits, min(timestamp) AS first_seen, max(timestamp) AS last_seen FROM n GROUP BY 1
)
SELECT g.*, l.short_url AS near_code
FROM g LEFT JOIN links l
  ON l.short_url = regexp_replace(regexp_replace(g.short_url, '^\s+|\s+$', '', 'g'), '/$', '')
