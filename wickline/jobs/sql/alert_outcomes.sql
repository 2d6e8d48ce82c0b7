-- Returns 1, 5 and 20 candles after past alerts, next to those after any stored candle.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
, priced AS (SELECT symbol, "interval", open_time, close, CASE "interval" WHEN '1m' THEN 60000 WHEN '3m' THEN 180000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000 WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000 WHEN '1d' THEN 86400000 WHEN '1w' THEN 604800000 END::BIGINT AS d FROM stored
             WHERE close > 0 AND isfinite(close))
, h AS (SELECT unnest([1, 5, 20]) AS horizon)
, moves AS (SELECT a.symbol, a."interval", a.open_time, horizon, ln(b.close / a.close) AS outcome
            FROM priced a CROSS JOIN h JOIN priced b
              ON a.symbol = b.symbol AND a."interval" = b."interval" AND b.open_time = a.open_time + horizon * a.d)
, base AS (SELECT "interval", horizon, avg(outcome) AS baseline_return FROM moves GROUP BY ALL)
, alerts AS (SELECT DISTINCT symbol, "interval", open_time, alert_type FROM alert_log
             WHERE "interval" IN ('1m', '3m', '5m', '15m', '1h', '4h', '1d', '1w'))
SELECT alert_type, "interval", horizon, count(*) AS alerts, count(outcome) AS measured, avg(outcome) AS mean_return,
       avg(CASE WHEN outcome > 0 THEN 1.0 WHEN outcome <= 0 THEN 0.0 END) AS win_rate, any_value(baseline_return) AS baseline_return
FROM alerts CROSS JOIN h LEFT JOIN moves USING (symbol, "interval", open_time, horizon) LEFT JOIN base USING ("interval", horizon)
GROUP BY alert_type, "interval", horizon
