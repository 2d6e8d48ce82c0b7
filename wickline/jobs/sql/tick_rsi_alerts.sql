-- Alert rule on hourly candles built from trades, with the 28-close RSI.
WITH t AS (SELECT DISTINCT ON (symbol, tick_id) symbol, tick_id, ts, price, size FROM trades),
v AS (SELECT symbol, tick_id, ts, price, size, epoch_ms(ts) AS ms FROM t
      WHERE ts IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0),
candles AS (SELECT symbol, '1h' AS "interval", ms - (ms % 3600000) AS open_time,
                   first(price ORDER BY ts DESC, tick_id DESC) AS close
            FROM v GROUP BY ALL)
, w AS (SELECT symbol, "interval", open_time,
               list(close) OVER (PARTITION BY symbol, "interval" ORDER BY open_time ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS cl
        FROM candles)
, r AS (SELECT *, CASE WHEN len(cl) - 1 >= 14 THEN list_reduce(list_transform(range(2, len(cl) + 1), lambda i: {'g': greatest(cl[i] - cl[i - 1], 0.0), 'l': greatest(cl[i - 1] - cl[i], 0.0)}), lambda acc, x: {'g': acc.g * (1 - 1 / 14) + x.g / 14, 'l': acc.l * (1 - 1 / 14) + x.l / 14}) END AS gl FROM w)
, rated AS (SELECT symbol, "interval", open_time,
                   CASE WHEN gl.g + gl.l > 0 THEN 100 * gl.g / (gl.g + gl.l) END AS rsi,
                   row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time DESC) AS rk FROM r)
, alerts AS (
  SELECT symbol, "interval", open_time, 'RSI_UNDER_30' AS alert_type, rsi,
         strftime(timezone('America/Mexico_City', timezone('UTC', epoch_ms(open_time))), '%Y-%m-%d %H:%M') AS local_time
  FROM rated s
  WHERE rk = 2 AND 1774828800000 >= open_time + 3600000 AND rsi IS NOT NULL AND rsi < 30
    AND NOT EXISTS (SELECT 1 FROM alert_log a WHERE a.symbol = s.symbol AND a."interval" = s."interval"
                    AND a.open_time = s.open_time AND a.alert_type = 'RSI_UNDER_30'))
SELECT *, '⚠️ RSI ' || symbol || ' ' || "interval" || chr(10) || local_time || chr(10)
          || 'RSI = ' || printf('%.2f', rsi) AS message FROM alerts
