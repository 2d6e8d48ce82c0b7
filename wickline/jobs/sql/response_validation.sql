-- Status and malformed-bar count of every distinct response.
WITH r AS (SELECT symbol, "interval", fetched_at, count(*) AS deliveries, first(bars) AS bars, first(error) AS error
           FROM bar_responses GROUP BY symbol, "interval", fetched_at)
SELECT symbol, "interval", fetched_at,
       CASE WHEN error IS NOT NULL THEN 'error' WHEN bars IS NULL OR len(bars) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CAST(coalesce(len(bars), 0) AS BIGINT) AS bars,
       CAST(coalesce(len(bars), 0) - coalesce(len(list_filter(bars, lambda bar: bar IS NOT NULL AND len(bar) >= 6 AND NOT list_bool_or(list_transform(bar, lambda x: x IS NULL OR isnan(x))))), 0) AS BIGINT) AS bad_bars,
       list_max(list_transform(list_filter(bars, lambda bar: bar IS NOT NULL AND len(bar) >= 6 AND NOT list_bool_or(list_transform(bar, lambda x: x IS NULL OR isnan(x)))), lambda bar: CAST(bar[1] AS BIGINT))) AS newest_open_time,
       CAST(deliveries AS BIGINT) AS deliveries
FROM r
