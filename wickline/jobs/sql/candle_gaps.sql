-- Runs of missing candles between consecutive stored candles.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
, d AS (SELECT symbol, "interval", open_time, CASE "interval" WHEN '1m' THEN 60000 WHEN '3m' THEN 180000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000 WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000 WHEN '1d' THEN 86400000 WHEN '1w' THEN 604800000 END::BIGINT AS dur,
               lag(open_time) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS prev
        FROM stored)
SELECT symbol, "interval", prev + dur AS gap_start, open_time - dur AS gap_end,
       CAST(floor((open_time - prev) / dur) AS BIGINT) - 1 AS missing
FROM d WHERE prev IS NOT NULL AND open_time - prev > dur
