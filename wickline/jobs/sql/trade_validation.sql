-- Quality report of the trade feed per symbol.
WITH once AS (SELECT symbol, tick_id, count(*) AS copies, first(ts) AS ts, first(price) AS price, first(size) AS size
              FROM trades GROUP BY symbol, tick_id)
SELECT symbol, CAST(sum(copies) AS BIGINT) AS "rows", CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE price IS NULL) AS null_price, count(*) FILTER (WHERE isnan(price)) AS nan_price,
       count(*) FILTER (WHERE price <= 0) AS bad_price, count(*) FILTER (WHERE size IS NULL) AS null_size,
       count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND size IS NOT NULL) AS valid,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM once GROUP BY symbol
