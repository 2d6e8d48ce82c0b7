-- RSI of each symbol's second-newest candle, when closed, at every polled timeframe.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time DESC) AS rk FROM stored)
, last AS (SELECT symbol, "interval", CASE WHEN isnan(rsi) THEN NULL ELSE rsi END AS rsi FROM ranked
           WHERE rk = 2 AND "interval" <> '1m'
             AND 1774828800000 >= open_time + CASE "interval" WHEN '1m' THEN 60000 WHEN '3m' THEN 180000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000 WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000 WHEN '1d' THEN 86400000 WHEN '1w' THEN 604800000 END::BIGINT)
SELECT symbol, max(rsi) FILTER ("interval" = '3m') AS rsi_3m, max(rsi) FILTER ("interval" = '5m') AS rsi_5m, max(rsi) FILTER ("interval" = '15m') AS rsi_15m, max(rsi) FILTER ("interval" = '1h') AS rsi_1h, max(rsi) FILTER ("interval" = '4h') AS rsi_4h, max(rsi) FILTER ("interval" = '1d') AS rsi_1d, max(rsi) FILTER ("interval" = '1w') AS rsi_1w,
       CAST(count(*) FILTER (rsi < 30) AS INTEGER) AS oversold, CAST(count(*) FILTER (rsi > 70) AS INTEGER) AS overbought
FROM last GROUP BY symbol ORDER BY oversold DESC
