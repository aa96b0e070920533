-- Every raw click with its UTC day.
SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(timestamp) / 86400000000) AS INTEGER)) AS click_day, * FROM click_events
