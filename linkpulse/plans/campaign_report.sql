-- Links and clicks per owner and campaign, from the parameters in each undeleted link's destination.
WITH u AS (
  SELECT id, user_id, split_part(destination_url, '#', 1) AS url FROM links WHERE deleted_date IS NULL
), parts AS (
  SELECT id, user_id, unnest(string_split(substr(url, instr(url, '?') + 1), '&')) AS part,
         generate_subscripts(string_split(substr(url, instr(url, '?') + 1), '&'), 1) AS pos
  FROM u WHERE instr(url, '?') > 0
), named AS (
  SELECT id, user_id, pos, split_part(part, '=', 1) AS name, substr(part, length(split_part(part, '=', 1)) + 2) AS value
  FROM parts
), tagged AS (
  SELECT id, user_id,
         nullif(arg_min(value, pos) FILTER (WHERE name = 'utm_source'), '') AS utm_source,
         nullif(arg_min(value, pos) FILTER (WHERE name = 'utm_medium'), '') AS utm_medium,
         nullif(arg_min(value, pos) FILTER (WHERE name = 'utm_campaign'), '') AS utm_campaign
  FROM named GROUP BY id, user_id
)
SELECT t.user_id, utm_source, utm_medium, utm_campaign, count(DISTINCT t.id) AS links,
       count(DISTINCT e.url_id) AS clicked_links, count(e.url_id) AS clicks,
       min(e.timestamp) AS first_click, max(e.timestamp) AS last_click
FROM tagged t LEFT JOIN click_events e ON e.url_id = t.id
WHERE coalesce(utm_source, utm_medium, utm_campaign) IS NOT NULL
GROUP BY ALL
