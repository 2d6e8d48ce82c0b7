-- 28-close RSI against full-history RSI where both exist.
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
, r AS (SELECT symbol, "interval", open_time,
               CASE WHEN len(cl) - 1 >= 14 THEN list_reduce(list_transform(range(2, len(cl) + 1), lambda i: {'g': greatest(cl[i] - cl[i - 1], 0.0), 'l': greatest(cl[i - 1] - cl[i], 0.0)}), lambda acc, x: {'g': acc.g * (1 - 1 / 14) + x.g / 14, 'l': acc.l * (1 - 1 / 14) + x.l / 14}) END AS gl,
               CASE WHEN len(cl[greatest(len(cl) - 27, 1):]) - 1 >= 14
                    THEN list_reduce(list_transform(range(greatest(len(cl) - 26, 2), len(cl) + 1),
                         lambda i: {'g': greatest(cl[i] - cl[i - 1], 0.0), 'l': greatest(cl[i - 1] - cl[i], 0.0)}), lambda acc, x: {'g': acc.g * (1 - 1 / 14) + x.g / 14, 'l': acc.l * (1 - 1 / 14) + x.l / 14}) END AS g28
        FROM w)
, v AS (SELECT symbol, "interval", open_time,
               CASE WHEN g28.g + g28.l > 0 THEN 100 * g28.g / (g28.g + g28.l) END AS rsi_28,
               CASE WHEN gl.g + gl.l > 0 THEN 100 * gl.g / (gl.g + gl.l) END AS rsi_full FROM r)
SELECT symbol, "interval", open_time, rsi_28, rsi_full, rsi_28 - rsi_full AS drift,
       rsi_28 < 30 AS oversold_28, rsi_full < 30 AS oversold_full
FROM v WHERE rsi_28 IS NOT NULL AND rsi_full IS NOT NULL
