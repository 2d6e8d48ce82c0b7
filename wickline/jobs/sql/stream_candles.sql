-- Final result of the trade candle stream: candles at 1m, 5m and 1h over distinct valid trades.
WITH t AS (SELECT DISTINCT ON (symbol, tick_id) symbol, tick_id, ts, price, size FROM trades),
v AS (SELECT symbol, tick_id, ts, price, size, epoch_ms(ts) AS ms FROM t
      WHERE ts IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0),
f AS (SELECT "interval", CAST(minutes AS BIGINT) * 60000 AS d,
             CASE WHEN "interval" = '1w' THEN 345600000 ELSE 0 END AS o FROM timeframes WHERE "interval" IN ('1m', '5m', '1h')),
candles AS (SELECT symbol, "interval", ms - ((ms - o) % d) AS open_time,
                   first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
                   first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(size) AS volume, count(*) AS trades
            FROM v, f GROUP BY ALL)
SELECT * FROM candles
