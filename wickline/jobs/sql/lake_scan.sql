-- Every lake row with its folder values, datetime, hour and minute.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time,
       CAST(year(epoch_ms(open_time)) AS INTEGER) AS year, CAST(month(epoch_ms(open_time)) AS INTEGER) AS month,
       CAST(day(epoch_ms(open_time)) AS INTEGER) AS day, timezone('UTC', epoch_ms(open_time)) AS datetime,
       CAST(hour(epoch_ms(open_time)) AS INTEGER) AS hour, CAST(minute(epoch_ms(open_time)) AS INTEGER) AS minute
FROM stored
