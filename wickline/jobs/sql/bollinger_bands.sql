-- Trailing 20-close mean plus or minus two population deviations.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
, c AS (SELECT symbol, "interval", open_time, close FROM stored WHERE close IS NOT NULL AND NOT isnan(close))
, w AS (SELECT symbol, "interval", open_time, close,
               count(close) OVER f AS n, avg(close) OVER f AS m, stddev_pop(close) OVER f AS sd
        FROM c WINDOW f AS (PARTITION BY symbol, "interval" ORDER BY open_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, "interval", open_time, close,
       CASE WHEN n = 20 THEN m + 2 * sd END AS bb_upper, CASE WHEN n = 20 THEN m - 2 * sd END AS bb_lower
FROM w
