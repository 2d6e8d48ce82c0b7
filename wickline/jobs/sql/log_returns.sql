-- Log return of the close against the previous stored candle.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
, p AS (SELECT symbol, "interval", open_time, close,
               lag(close) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS prev FROM stored)
SELECT symbol, "interval", open_time, close,
       CASE WHEN close IS NULL OR prev IS NULL OR isnan(close) OR isnan(prev) OR prev = 0 THEN NULL
            WHEN close / prev > 0 THEN ln(close / prev) END AS returns
FROM p
