-- Daily latency percentiles and threshold shares over distinct non-prefetch visits.
WITH v AS (
  SELECT DISTINCT ON (visit_id) * FROM visits
), n AS (
  SELECT * FROM v
  WHERE NOT (coalesce(lower(purpose) = 'prefetch', false) OR coalesce(lower(x_moz) = 'prefetch', false)
             OR coalesce(starts_with(lower(sec_purpose), 'prefetch'), false))
)
SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(timestamp) / 86400000000) AS INTEGER)) AS visit_day, count(*) AS visits,
       quantile_cont(response_latency_ms, 0.5) AS p50, quantile_cont(response_latency_ms, 0.95) AS p95,
       quantile_cont(response_latency_ms, 0.99) AS p99,
       avg(CASE WHEN response_latency_ms <= 10 THEN 1.0 ELSE 0.0 END) AS within_10,
       avg(CASE WHEN response_latency_ms <= 25 THEN 1.0 ELSE 0.0 END) AS within_25,
       avg(CASE WHEN response_latency_ms <= 50 THEN 1.0 ELSE 0.0 END) AS within_50,
       avg(CASE WHEN response_latency_ms <= 100 THEN 1.0 ELSE 0.0 END) AS within_100,
       avg(CASE WHEN response_latency_ms <= 200 THEN 1.0 ELSE 0.0 END) AS within_200,
       quantile_cont(response_latency_ms, 0.99) <= 50 AS meets_target
FROM n GROUP BY 1
