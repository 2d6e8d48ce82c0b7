-- Duration in ms of every timeframe label used by stored candles.
SELECT DISTINCT c."interval", CAST(t.minutes AS BIGINT) * 60000 AS duration_ms
FROM candle_log c JOIN timeframes t ON t."interval" = c."interval"
