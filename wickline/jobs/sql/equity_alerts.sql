-- New oversold alerts for tracked equities over the bars of the month before as_of.
WITH d AS (SELECT DISTINCT * FROM stock_bars),
t AS (SELECT Ticker AS symbol, "Interval" AS "interval",
             coalesce(timezone('UTC', CAST("Date" AS TIMESTAMP)), Datetime) AS ts,
             "Open" AS open, High AS high, Low AS low, "Close" AS close, CAST(Volume AS DOUBLE) AS volume FROM d),
p AS (SELECT *, epoch_ms(ts) AS open_time,
             lag(close) OVER (PARTITION BY symbol, "interval" ORDER BY ts) AS prev FROM t
      WHERE ts BETWEEN timezone('UTC', TIMESTAMP '2026-02-28') AND timezone('UTC', TIMESTAMP '2026-03-30')
        AND symbol IN (SELECT upper(trim(symbol)) FROM watchlist GROUP BY 1 HAVING min(lower(trim(asset_class))) = 'equity')),
stock AS (SELECT symbol, "interval", open_time, ts AS "timestamp", open, high, low, close, volume,
                 CASE WHEN prev IS NULL OR isnan(prev) OR close IS NULL OR isnan(close) OR prev = 0 OR close / prev <= 0
                      THEN NULL ELSE ln(close / prev) END AS returns
          FROM p)
, c AS (SELECT * FROM stock WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
  AND volume IS NOT NULL AND NOT isnan(volume) AND returns IS NOT NULL AND NOT isnan(returns))
, w AS (SELECT symbol, "interval", open_time,
               list(close) OVER (PARTITION BY symbol, "interval" ORDER BY open_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cl
        FROM c)
, r AS (SELECT *, CASE WHEN len(cl) - 1 >= 14 THEN list_reduce(list_transform(range(2, len(cl) + 1), lambda i: {'g': greatest(cl[i] - cl[i - 1], 0.0), 'l': greatest(cl[i - 1] - cl[i], 0.0)}), lambda acc, x: {'g': acc.g * (1 - 1 / 14) + x.g / 14, 'l': acc.l * (1 - 1 / 14) + x.l / 14}) END AS gl FROM w)
, ranked AS (SELECT symbol, "interval", open_time, gl, row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time DESC) AS rk FROM r)
, alerts AS (
  SELECT symbol, "interval", open_time, 'RSI_UNDER_30' AS alert_type, 100 * gl.g / (gl.g + gl.l) AS rsi,
         strftime(timezone('America/Mexico_City', timezone('UTC', epoch_ms(open_time))), '%Y-%m-%d %H:%M') AS local_time
  FROM ranked s
  WHERE rk = 2 AND gl.g + gl.l > 0 AND 1774828800000 >= open_time + CASE "interval" WHEN '1m' THEN 60000 WHEN '3m' THEN 180000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000 WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000 WHEN '1d' THEN 86400000 WHEN '1w' THEN 604800000 END::BIGINT
    AND NOT EXISTS (SELECT 1 FROM alert_log a WHERE a.symbol = s.symbol AND a."interval" = s."interval"
                    AND a.open_time = s.open_time AND a.alert_type = 'RSI_UNDER_30'))
SELECT *, '⚠️ RSI ' || symbol || ' ' || "interval" || chr(10) || local_time || chr(10)
       || 'RSI = ' || printf('%.2f', rsi) AS message FROM alerts WHERE rsi < 30
