-- Tracked crypto series and whether a new candle can exist since the newest stored one.
WITH stored AS (
  SELECT symbol, "interval", open_time, open, high, low, close, volume, rsi, local_time
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingest_seq DESC) AS rn
        FROM candle_log)
  WHERE rn = 1
), tracked AS (
  SELECT symbol, asset_class, unnest(['1h', '1d', '4h', '15m', '5m', '3m', '1w']) AS "interval"
  FROM (SELECT symbol, min(asset_class) AS asset_class
        FROM (SELECT upper(trim(symbol)) AS symbol, lower(trim(asset_class)) AS asset_class FROM watchlist)
        WHERE symbol IS NOT NULL AND symbol <> '' GROUP BY symbol)), crypto AS (SELECT symbol, "interval", split_part(symbol, '/', 1) AS base FROM tracked WHERE asset_class = 'crypto'),
latest AS (SELECT symbol AS base, "interval", max(open_time) AS lot FROM stored GROUP BY ALL),
due_series AS (
  SELECT c.symbol, c."interval", c.base, CAST(coalesce(l.lot, 0) AS BIGINT) AS latest_open_time,
         coalesce(l.lot, 0) = 0 OR 1774828800000 - coalesce(l.lot, 0) >= CASE c."interval" WHEN '1m' THEN 60000 WHEN '3m' THEN 180000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000 WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000 WHEN '1d' THEN 86400000 WHEN '1w' THEN 604800000 END::BIGINT AS due
  FROM crypto c LEFT JOIN latest l ON l.base = c.base AND l."interval" = c."interval")
SELECT * FROM due_series
