-- Final result of the de-duplicated trade stream: each (symbol, tick_id) once.
SELECT DISTINCT ON (symbol, tick_id) symbol, ts, tick_id, price, size FROM trades
