-- The stored table after one poll run at as_of: every due tracked crypto series takes its newest landed
-- response; its rows after the first good bar, with RSI(14) over the response, replace stored rows by base.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
), tracked AS (
  SELECT symbol, asset_class, unnest(['1h', '1d', '4h', '15m', '5m', '3m', '1w']) AS "interval"
  FROM (SELECT symbol, min(asset_class) AS asset_class
        FROM (SELECT upper(trim(symbol)) AS symbol, lower(trim(asset_class)) AS asset_class FROM watchlist)
        WHERE symbol IS NOT NULL AND symbol <> '' GROUP BY symbol)), crypto AS (SELECT symbol, "interval", split_part(symbol, '/', 1) AS base FROM tracked WHERE asset_class = 'crypto'),
latest AS (SELECT symbol AS base, "interval", max(open_time) AS lot FROM stored GROUP BY ALL),
due_series AS (
  SELECT c.symbol, c."interval", c.base, CAST(coalesce(l.lot, 0) AS BIGINT) AS latest_open_time,
         coalesce(l.lot, 0) = 0 OR 1774828800000 - coalesce(l.lot, 0) >= CASE c."interval" WHEN '1m' THEN 60000 WHEN '3m' THEN 180000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000 WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000 WHEN '1d' THEN 86400000 WHEN '1w' THEN 604800000 END::BIGINT AS due
  FROM crypto c LEFT JOIN latest l ON l.base = c.base AND l."interval" = c."interval"),
resp AS (SELECT DISTINCT ON (symbol, "interval", fetched_at) * FROM bar_responses WHERE fetched_at <= 1774828800000),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval" ORDER BY fetched_at DESC) AS rn0
                          FROM resp) WHERE rn0 = 1),
r AS (SELECT n.symbol, n."interval", n.fetched_at, n.bars FROM newest n
      JOIN due_series d ON d.symbol = n.symbol AND d."interval" = n."interval"
      WHERE d.due AND n.error IS NULL AND n.bars IS NOT NULL AND len(n.bars) > 0),
g AS (SELECT symbol, "interval", fetched_at,
             list_sort(list_filter(bars, lambda b: b IS NOT NULL AND len(b) >= 6
                                   AND NOT list_bool_or(list_transform(b, lambda x: x IS NULL OR isnan(x))))) AS bs
      FROM r),
u AS (SELECT symbol, "interval", fetched_at, bs[2:] AS rest, unnest(range(1, len(bs))) AS j FROM g),
v AS (SELECT symbol, "interval", fetched_at, rest[j] AS b, list_transform(rest[1:j], lambda x: x[5]) AS cl FROM u),
w AS (SELECT *, CASE WHEN len(cl) - 1 >= 14 THEN list_reduce(list_transform(range(2, len(cl) + 1), lambda i: {'g': greatest(cl[i] - cl[i - 1], 0.0), 'l': greatest(cl[i - 1] - cl[i], 0.0)}), lambda acc, x: {'g': acc.g * (1 - 1 / 14) + x.g / 14, 'l': acc.l * (1 - 1 / 14) + x.l / 14}) END AS gl
      FROM v),
rows_ AS (SELECT split_part(symbol, '/', 1) AS base, symbol AS pair, "interval", fetched_at,
                 CAST(b[1] AS BIGINT) AS open_time, b[2] AS open, b[3] AS high, b[4] AS low, b[5] AS close,
                 b[6] AS volume, 100 * gl.g / (gl.g + gl.l) AS rsi
          FROM w WHERE gl.g + gl.l > 0),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY base, "interval", open_time
                                                    ORDER BY fetched_at DESC, pair DESC) AS rn FROM rows_)
         WHERE rn = 1),
written AS (SELECT base AS symbol, "interval", open_time, open, high, low, close, volume, rsi,
                   strftime(timezone('America/Mexico_City', timezone('UTC', epoch_ms(open_time))), '%Y-%m-%d %H:%M') AS local_time
            FROM best)
SELECT * FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM written w WHERE w.symbol = s.symbol AND w."interval" = s."interval"
                  AND w.open_time = s.open_time)
UNION ALL
SELECT * FROM written
