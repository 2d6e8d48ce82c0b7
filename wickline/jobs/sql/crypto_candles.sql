-- Bars of usable responses with returns inside each response; first bar and undefined returns dropped.
WITH r AS (SELECT DISTINCT ON (symbol, "interval", fetched_at) * FROM bar_responses
           WHERE error IS NULL AND bars IS NOT NULL AND len(bars) > 0),
b AS (SELECT symbol, "interval", fetched_at, unnest(bars) AS bar FROM r),
g AS (SELECT symbol, "interval", fetched_at, CAST(bar[1] AS BIGINT) AS open_time, bar[2] AS open, bar[3] AS high,
             bar[4] AS low, bar[5] AS close, bar[6] AS volume
      FROM b WHERE bar IS NOT NULL AND len(bar) >= 6 AND NOT list_bool_or(list_transform(bar, lambda x: x IS NULL OR isnan(x)))),
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol, "interval", fetched_at ORDER BY open_time) AS prev FROM g)
SELECT symbol, "interval", fetched_at, open_time, open, high, low, close, volume, ln(close / prev) AS returns,
       timezone('UTC', epoch_ms(open_time)) AS "timestamp", strftime(timezone('America/Mexico_City', timezone('UTC', epoch_ms(open_time))), '%Y-%m-%d %H:%M') AS local_time
FROM p WHERE prev IS NOT NULL AND prev <> 0 AND close / prev > 0
