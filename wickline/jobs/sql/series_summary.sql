-- One overview row per stored series.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
SELECT symbol, "interval", count(*) AS candles, min(open_time) AS first_open_time,
       max(open_time) AS last_open_time, min(low) AS min_low, max(high) AS max_high,
       (list(close ORDER BY open_time DESC))[1] AS last_close,
       count(*) FILTER (WHERE rsi IS NULL) AS null_rsi
FROM stored GROUP BY symbol, "interval"
