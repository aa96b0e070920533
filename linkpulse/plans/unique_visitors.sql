-- Visits and different visitors per link, and per owner over all links, in windows that end at epoch 1743379170.
WITH v AS (
  SELECT DISTINCT ON (visit_id) * FROM visits
), reached AS (
  SELECT l.id AS url_id, l.user_id, epoch_us(v.timestamp) AS us, v.user_agent,
         CASE WHEN x_forwarded_for IS NOT NULL AND NOT regexp_full_match(x_forwarded_for, '\s*')
                THEN regexp_replace(split_part(x_forwarded_for, ',', 1), '^\s+|\s+$', '', 'g')
              WHEN x_real_ip IS NOT NULL AND NOT regexp_full_match(x_real_ip, '\s*')
                THEN regexp_replace(x_real_ip, '^\s+|\s+$', '', 'g')
              ELSE remote_addr END AS client_ip
  FROM v JOIN links l ON l.short_url = v.short_url
  WHERE NOT (coalesce(lower(v.purpose) = 'prefetch', false) OR coalesce(lower(v.x_moz) = 'prefetch', false)
             OR coalesce(starts_with(lower(v.sec_purpose), 'prefetch'), false))
    AND l.created_date <= v.timestamp AND (l.deleted_date IS NULL OR l.deleted_date > v.timestamp)
    AND NOT l.disabled AND (l.expiry_date IS NULL OR l.expiry_date > v.timestamp)
), w AS (
  SELECT * FROM (VALUES ('1h', 1), ('4h', 4), ('1d', 24), ('3d', 72), ('7d', 168), ('30d', 720)) t(window_name, hours)
), hits AS (
  SELECT r.*, w.window_name, {'ip': client_ip, 'agent': user_agent} AS visitor
  FROM reached r JOIN w ON r.us BETWEEN 1743379170000000 - w.hours * 3600000000 AND 1743379170000000
)
SELECT user_id, url_id, window_name AS "window", count(*) AS visits, count(DISTINCT visitor) AS visitors
FROM hits GROUP BY user_id, url_id, window_name
UNION ALL
SELECT user_id, NULL, window_name, count(*), count(DISTINCT visitor)
FROM hits WHERE user_id IS NOT NULL GROUP BY user_id, window_name
