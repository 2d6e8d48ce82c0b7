-- Equity bars as candles with returns; incomplete rows dropped.
WITH d AS (SELECT DISTINCT * FROM stock_bars),
t AS (SELECT Ticker AS symbol, "Interval" AS "interval",
             coalesce(timezone('UTC', CAST("Date" AS TIMESTAMP)), Datetime) AS ts,
             "Open" AS open, High AS high, Low AS low, "Close" AS close, CAST(Volume AS DOUBLE) AS volume FROM d),
p AS (SELECT *, epoch_ms(ts) AS open_time,
             lag(close) OVER (PARTITION BY symbol, "interval" ORDER BY ts) AS prev FROM t WHERE ts IS NOT NULL),
stock AS (SELECT symbol, "interval", open_time, ts AS "timestamp", open, high, low, close, volume,
                 CASE WHEN prev IS NULL OR isnan(prev) OR close IS NULL OR isnan(close) OR prev = 0 OR close / prev <= 0
                      THEN NULL ELSE ln(close / prev) END AS returns
          FROM p)
SELECT * FROM stock WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
  AND volume IS NOT NULL AND NOT isnan(volume) AND returns IS NOT NULL AND NOT isnan(returns)
