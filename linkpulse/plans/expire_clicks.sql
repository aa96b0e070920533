-- Raw clicks kept by a 30-day retention at 2025-03-30 23:59:30 UTC.
SELECT * FROM click_events
WHERE floor(epoch_us(timestamp) / 1000000) + 30 * 86400 > 1743379170
