-- Full-history RSI(14) seeded with the first change; warm-up and flat rows give none.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
, c AS (SELECT symbol, "interval", open_time, close FROM stored WHERE close IS NOT NULL AND NOT isnan(close))
, w AS (SELECT symbol, "interval", open_time,
               list(close) OVER (PARTITION BY symbol, "interval" ORDER BY open_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cl
        FROM c)
, r AS (SELECT *, CASE WHEN len(cl) - 1 >= 14 THEN list_reduce(list_transform(range(2, len(cl) + 1), lambda i: {'g': greatest(cl[i] - cl[i - 1], 0.0), 'l': greatest(cl[i - 1] - cl[i], 0.0)}), lambda acc, x: {'g': acc.g * (1 - 1 / 14) + x.g / 14, 'l': acc.l * (1 - 1 / 14) + x.l / 14}) END AS gl FROM w)
SELECT symbol, "interval", open_time, 100 * gl.g / (gl.g + gl.l) AS rsi FROM r WHERE gl.g + gl.l > 0
