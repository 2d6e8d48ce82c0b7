-- Stored candles with RSI present and strictly below 30.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
SELECT * FROM stored WHERE rsi IS NOT NULL AND NOT isnan(rsi) AND rsi < 30
