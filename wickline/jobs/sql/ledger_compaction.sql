-- One entry per alert key with its first batch and its number of copies.
SELECT symbol, "interval", open_time, alert_type, min(batch_id) AS first_batch, count(*) AS copies
FROM alert_log GROUP BY symbol, "interval", open_time, alert_type
