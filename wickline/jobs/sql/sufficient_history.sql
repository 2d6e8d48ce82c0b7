-- Candles with a close per series, and whether RSI(14) is possible.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
SELECT symbol, "interval", count(close) AS candles, count(close) >= 15 AS sufficient
FROM stored GROUP BY symbol, "interval"
