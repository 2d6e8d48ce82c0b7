-- Every cleaned watchlist symbol at each of the seven polled timeframes.
WITH tracked AS (
  SELECT symbol, asset_class, unnest(['1h', '1d', '4h', '15m', '5m', '3m', '1w']) AS "interval"
  FROM (SELECT symbol, min(asset_class) AS asset_class
        FROM (SELECT upper(trim(symbol)) AS symbol, lower(trim(asset_class)) AS asset_class FROM watchlist)
        WHERE symbol IS NOT NULL AND symbol <> '' GROUP BY symbol))
SELECT symbol, asset_class, "interval" FROM tracked
