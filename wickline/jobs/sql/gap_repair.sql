-- The stored table with every candle from whichever source fetched it last, and RSI over the result.
WITH b AS (SELECT symbol, "interval", fetched_at, page_no, unnest(bars) AS bar FROM history_pages),
g AS (SELECT symbol, "interval", fetched_at, page_no, CAST(bar[1] AS BIGINT) AS open_time, bar[2] AS open,
             bar[3] AS high, bar[4] AS low, bar[5] AS close, bar[6] AS volume
      FROM b WHERE bar IS NOT NULL AND len(bar) >= 6 AND NOT list_bool_or(list_transform(bar, lambda x: x IS NULL OR isnan(x))))
, filled AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time
                                                         ORDER BY fetched_at DESC, page_no DESC) AS rn FROM g) WHERE rn = 1)
, latest AS (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn FROM candle_log)
, both_sources AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, 'stored' AS source, ingest_seq // 100 AS fetched_at, '' AS pair
  FROM latest WHERE rn = 1
  UNION ALL
  SELECT split_part(symbol, '/', 1), "interval", open_time, open, high, low, close, volume, 'backfill', fetched_at, symbol FROM filled)
, repaired AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY fetched_at DESC, source DESC, pair DESC) AS rk
    FROM both_sources) WHERE rk = 1)
, c AS (SELECT symbol, "interval", open_time, close FROM repaired WHERE close IS NOT NULL AND NOT isnan(close))
, w AS (SELECT symbol, "interval", open_time,
               list(close) OVER (PARTITION BY symbol, "interval" ORDER BY open_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cl
        FROM c)
, r AS (SELECT *, CASE WHEN len(cl) - 1 >= 14 THEN list_reduce(list_transform(range(2, len(cl) + 1), lambda i: {'g': greatest(cl[i] - cl[i - 1], 0.0), 'l': greatest(cl[i - 1] - cl[i], 0.0)}), lambda acc, x: {'g': acc.g * (1 - 1 / 14) + x.g / 14, 'l': acc.l * (1 - 1 / 14) + x.l / 14}) END AS gl FROM w)
SELECT p.symbol, p."interval", p.open_time, open, high, low, close, volume,
       CASE WHEN gl.g + gl.l > 0 THEN 100 * gl.g / (gl.g + gl.l) END AS rsi,
       strftime(timezone('America/Mexico_City', timezone('UTC', epoch_ms(p.open_time))), '%Y-%m-%d %H:%M') AS local_time, source
FROM repaired p LEFT JOIN (SELECT symbol, "interval", open_time, gl FROM r) USING (symbol, "interval", open_time)
