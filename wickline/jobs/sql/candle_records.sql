-- Every revision on the ten table columns, NaN as NULL.
SELECT symbol, "interval", open_time,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
       CASE WHEN isnan(rsi) THEN NULL ELSE rsi END AS rsi,
       local_time
FROM candle_log
