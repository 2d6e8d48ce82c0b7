-- Oversold stored candles that the landed ledger does not hold.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
SELECT symbol, "interval", open_time, 'RSI_UNDER_30' AS alert_type, rsi FROM stored s
WHERE rsi IS NOT NULL AND NOT isnan(rsi) AND rsi < 30
  AND NOT EXISTS (SELECT 1 FROM alert_log a WHERE a.symbol = s.symbol AND a."interval" = s."interval"
                  AND a.open_time = s.open_time AND a.alert_type = 'RSI_UNDER_30')
