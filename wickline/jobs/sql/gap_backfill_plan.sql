-- Backfill pages of at most 700 candles covering every gap.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
)
, d AS (SELECT symbol, "interval", open_time, CASE "interval" WHEN '1m' THEN 60000 WHEN '3m' THEN 180000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000 WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000 WHEN '1d' THEN 86400000 WHEN '1w' THEN 604800000 END::BIGINT AS dur,
               lag(open_time) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS prev
        FROM stored),
gaps AS (SELECT symbol, "interval", dur, prev + dur AS gap_start, open_time - dur AS gap_end
         FROM d WHERE prev IS NOT NULL AND open_time - prev > dur),
pages AS (SELECT symbol, "interval", dur, gap_start, gap_end,
                 unnest(range(CAST(floor((gap_end - gap_start) / (700 * dur)) AS BIGINT) + 1)) AS page_no
          FROM gaps)
SELECT symbol, "interval", gap_start, CAST(page_no AS INTEGER) AS page_no,
       gap_start + page_no * 700 * dur AS page_start,
       least(gap_start + page_no * 700 * dur + 699 * dur, gap_end) AS page_end,
       CAST((least(gap_start + page_no * 700 * dur + 699 * dur, gap_end) - (gap_start + page_no * 700 * dur)) / dur AS BIGINT) + 1 AS candles
FROM pages
