-- One continuous history per series from all backfill pages; the newest page wins overlaps.
WITH b AS (SELECT symbol, "interval", fetched_at, page_no, unnest(bars) AS bar FROM history_pages),
g AS (SELECT symbol, "interval", fetched_at, page_no, CAST(bar[1] AS BIGINT) AS open_time, bar[2] AS open,
             bar[3] AS high, bar[4] AS low, bar[5] AS close, bar[6] AS volume
      FROM b WHERE bar IS NOT NULL AND len(bar) >= 6 AND NOT list_bool_or(list_transform(bar, lambda x: x IS NULL OR isnan(x)))),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time
                                                      ORDER BY fetched_at DESC, page_no DESC) AS rn FROM g) WHERE rn = 1),
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS prev FROM best)
SELECT symbol, "interval", open_time AS id, timezone('UTC', epoch_ms(open_time)) AS "timestamp",
       timezone('America/Mexico_City', timezone('UTC', epoch_ms(open_time))) AS timestamp_local,
       open, high, low, close, volume,
       CASE WHEN prev IS NULL OR prev = 0 OR close / prev <= 0 THEN NULL ELSE ln(close / prev) END AS returns,
       CAST(year(epoch_ms(open_time)) AS INTEGER) AS year, CAST(month(epoch_ms(open_time)) AS INTEGER) AS month,
       CAST(day(epoch_ms(open_time)) AS INTEGER) AS day, CAST(epoch_ms(open_time) AS DATE) AS fecha
FROM p
