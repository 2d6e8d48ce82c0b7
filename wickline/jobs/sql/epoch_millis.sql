-- Open time of every landed bar as epoch ms; values below 1e11 are seconds.
WITH b AS (SELECT symbol, "interval", fetched_at, unnest(range(len(bars))) AS position, unnest(bars) AS bar
           FROM bar_responses WHERE bars IS NOT NULL)
SELECT symbol, "interval", fetched_at, CAST(position AS INTEGER) AS position,
       CASE WHEN bar[1] IS NULL OR isnan(bar[1]) THEN NULL
            WHEN bar[1] < 1e11 THEN CAST(trunc(bar[1]) AS BIGINT) * 1000
            ELSE CAST(trunc(bar[1]) AS BIGINT) END AS open_time
FROM b
