-- Three-line alert text for every stored candle with an RSI.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
SELECT symbol, "interval", open_time,
       '⚠️ RSI ' || symbol || ' ' || "interval" || chr(10) || coalesce(local_time, strftime(timezone('America/Mexico_City', timezone('UTC', epoch_ms(open_time))), '%Y-%m-%d %H:%M'))
       || chr(10) || 'RSI = ' || printf('%.2f', rsi) AS message
FROM stored WHERE rsi IS NOT NULL
