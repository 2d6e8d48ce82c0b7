-- The first stored series (least symbol, then interval), whole.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
, first_series AS (SELECT symbol, "interval" FROM stored ORDER BY symbol, "interval" LIMIT 1)
SELECT s.* FROM stored s JOIN first_series f USING (symbol, "interval") ORDER BY open_time
