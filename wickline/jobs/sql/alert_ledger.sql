-- The ledger after the alert run: landed entries plus new alerts, each key once.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time DESC) AS rk FROM stored)
, alerts AS (
  SELECT symbol, "interval", open_time, 'RSI_UNDER_30' AS alert_type, rsi,
         coalesce(local_time, strftime(timezone('America/Mexico_City', timezone('UTC', epoch_ms(open_time))), '%Y-%m-%d %H:%M')) AS local_time
  FROM ranked s
  WHERE rk = 2 AND 1774828800000 >= open_time + CASE "interval" WHEN '1m' THEN 60000 WHEN '3m' THEN 180000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000 WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000 WHEN '1d' THEN 86400000 WHEN '1w' THEN 604800000 END::BIGINT
    AND rsi IS NOT NULL AND NOT isnan(rsi) AND rsi < 30
    AND NOT EXISTS (SELECT 1 FROM alert_log a WHERE a.symbol = s.symbol AND a."interval" = s."interval"
                    AND a.open_time = s.open_time AND a.alert_type = 'RSI_UNDER_30'))
, messages AS (
  SELECT *, '⚠️ RSI ' || symbol || ' ' || "interval" || chr(10) || local_time || chr(10)
            || 'RSI = ' || printf('%.2f', rsi) AS message FROM alerts)
SELECT symbol, "interval", open_time, alert_type FROM alert_log
UNION
SELECT symbol, "interval", open_time, alert_type FROM messages
