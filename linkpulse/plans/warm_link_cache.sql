-- The 50,000 active links with most visits in the seven days up to epoch 1743379170, with their time to live.
WITH v AS (
  SELECT DISTINCT ON (visit_id) * FROM visits
), asked AS (
  SELECT short_url, count(*) AS visits FROM v
  WHERE epoch_us(timestamp) BETWEEN 1743379170000000 - 7 * 86400000000 AND 1743379170000000
    AND NOT (coalesce(lower(purpose) = 'prefetch', false) OR coalesce(lower(x_moz) = 'prefetch', false)
             OR coalesce(starts_with(lower(sec_purpose), 'prefetch'), false))
  GROUP BY short_url
), entries AS (
  SELECT l.id AS url_id, l.user_id, l.short_url, l.destination_url, l.is_protected, l.expiry_date, a.visits,
         least(coalesce((epoch_us(l.expiry_date) - 1743379170000000) // 1000, 3600000), 3600000) AS ttl_ms
  FROM links l JOIN asked a ON a.short_url = l.short_url
  WHERE l.deleted_date IS NULL AND NOT l.disabled
    AND (l.expiry_date IS NULL OR epoch_us(l.expiry_date) > 1743379170000000)
)
SELECT row_number() OVER (ORDER BY visits DESC, url_id) AS rank, *
FROM entries WHERE ttl_ms > 0 ORDER BY rank LIMIT 50000
