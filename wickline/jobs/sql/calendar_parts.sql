-- UTC year, month, day and date of every stored candle.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
SELECT symbol, "interval", open_time,
       CAST(year(epoch_ms(open_time)) AS INTEGER) AS year, CAST(month(epoch_ms(open_time)) AS INTEGER) AS month,
       CAST(day(epoch_ms(open_time)) AS INTEGER) AS day, CAST(epoch_ms(open_time) AS DATE) AS fecha
FROM stored
