-- Revisions with no NULL and no NaN anywhere.
SELECT * FROM candle_log
WHERE symbol IS NOT NULL AND "interval" IS NOT NULL AND open_time IS NOT NULL AND local_time IS NOT NULL
  AND ingest_seq IS NOT NULL
  AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
  AND volume IS NOT NULL AND NOT isnan(volume) AND rsi IS NOT NULL AND NOT isnan(rsi)
