-- Close equal to the minimum of the trailing 20 stored candles, none missing.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
SELECT symbol, "interval", open_time, close,
       coalesce(count(*) OVER f = 20 AND count(close) OVER f = 20
                AND sum(CASE WHEN isnan(close) THEN 1 ELSE 0 END) OVER f = 0
                AND close = min(close) OVER f, false) AS is_local_min
FROM stored WINDOW f AS (PARTITION BY symbol, "interval" ORDER BY open_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
