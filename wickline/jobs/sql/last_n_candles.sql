-- The 30 newest stored candles of every series.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time DESC) AS rk FROM stored)
WHERE rk <= 30
