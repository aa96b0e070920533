-- Client address of every distinct visit from proxy headers or the peer address.
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM visits)
SELECT visit_id,
       CASE WHEN x_forwarded_for IS NOT NULL AND NOT regexp_full_match(x_forwarded_for, '\s*')
              THEN regexp_replace(split_part(x_forwarded_for, ',', 1), '^\s+|\s+$', '', 'g')
            WHEN x_real_ip IS NOT NULL AND NOT regexp_full_match(x_real_ip, '\s*')
              THEN regexp_replace(x_real_ip, '^\s+|\s+$', '', 'g')
            ELSE remote_addr END AS client_ip
FROM v
