-- Every (link id, broken catalog rule).
WITH d AS (SELECT short_url FROM links GROUP BY 1 HAVING count(*) > 1),
r AS (
  SELECT l.id,
    [CASE WHEN regexp_full_match(l.short_url, '\s*') THEN 'code_blank' END,
     CASE WHEN octet_length(encode(l.short_url)) > 30 AND length(l.short_url) + (
            SELECT count(*) FROM unnest(string_split(l.short_url, '')) t(ch) WHERE unicode(ch) > 65535) > 30
          THEN 'code_too_long' END,
     CASE WHEN NOT regexp_full_match(l.short_url, '\s*') AND NOT regexp_full_match(l.short_url, '[A-Za-z0-9_-]*')
          THEN 'code_bad_chars' END,
     CASE WHEN l.short_url IN ('not-found-url', 'expired', 'password') THEN 'code_reserved' END,
     CASE WHEN l.short_url IN (SELECT short_url FROM d) THEN 'code_duplicate' END,
     CASE WHEN l.destination_url IS NULL OR regexp_full_match(l.destination_url, '\s*') THEN 'destination_blank' END,
     CASE WHEN l.is_protected <> (l.password_hash IS NOT NULL AND NOT regexp_full_match(l.password_hash, '\s*'))
          THEN 'protected_mismatch' END,
     CASE WHEN l.expiry_date < l.created_date THEN 'expiry_before_created' END,
     CASE WHEN l.deleted_date < l.created_date THEN 'deleted_before_created' END,
     CASE WHEN l.user_id IS NOT NULL AND l.user_id NOT IN (SELECT id FROM users) THEN 'owner_missing' END] AS rules
  FROM links l
)
SELECT id, rule FROM (SELECT id, unnest(rules) AS rule FROM r) WHERE rule IS NOT NULL
