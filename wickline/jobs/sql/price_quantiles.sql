-- Exact interpolated quartiles of the close per series, rounded to 4 places.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
, v AS (SELECT symbol, "interval",
               list_sort(list(close) FILTER (WHERE close IS NOT NULL AND NOT isnan(close))) AS xs
        FROM stored GROUP BY symbol, "interval"),
p AS (SELECT symbol, "interval", xs, unnest([0.25, 0.5, 0.75]) AS q FROM v),
r AS (SELECT symbol, "interval", q, xs, q * (len(xs) - 1) AS pos FROM p),
i AS (SELECT symbol, "interval", q, xs, CAST(floor(pos) AS BIGINT) AS j, pos - floor(pos) AS f FROM r),
x AS (SELECT symbol, "interval", q,
             CASE WHEN len(xs) = 0 THEN NULL
                  WHEN f = 0 THEN xs[j + 1]
                  ELSE xs[j + 1] + f * (xs[j + 2] - xs[j + 1]) END AS val
      FROM i)
SELECT symbol, "interval",
       CAST(printf('%.4f', max(val) FILTER (WHERE q = 0.25)) AS DOUBLE) AS q25,
       CAST(printf('%.4f', max(val) FILTER (WHERE q = 0.5)) AS DOUBLE) AS q50,
       CAST(printf('%.4f', max(val) FILTER (WHERE q = 0.75)) AS DOUBLE) AS q75
FROM x GROUP BY symbol, "interval"
