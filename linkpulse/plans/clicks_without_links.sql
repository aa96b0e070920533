-- Clicks whose link id has no catalog row.
SELECT url_id, count(*) AS clicks, count(DISTINCT event_id) AS events, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen
FROM click_events WHERE url_id NOT IN (SELECT id FROM links) GROUP BY url_id
