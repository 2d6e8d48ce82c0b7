-- Final table of the response ingest stream: rows after each response's first good bar, with RSI(14)
-- over the response's own bars, warm-up dropped; per key the newest fetch wins, then the pair sorting last.
WITH r AS (SELECT DISTINCT ON (symbol, "interval", fetched_at) * FROM bar_responses
           WHERE error IS NULL AND bars IS NOT NULL AND len(bars) > 0),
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
         WHERE rn = 1)
SELECT base AS symbol, "interval", open_time, open, high, low, close, volume, rsi,
       strftime(timezone('America/Mexico_City', timezone('UTC', epoch_ms(open_time))), '%Y-%m-%d %H:%M') AS local_time
FROM best
