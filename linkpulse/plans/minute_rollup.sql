-- Per-minute click counts and latency sums by link, country, device, browser and referrer.
SELECT to_timestamp(floor(epoch_us(timestamp) / 60000000) * 60) AS minute, url_id, country_code, device_type,
       browser, referrer, count(*) AS clicks, sum(response_latency_ms) AS latency_sum_ms
FROM click_events GROUP BY ALL
