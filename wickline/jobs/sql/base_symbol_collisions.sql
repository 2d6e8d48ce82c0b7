-- Bases traded under several quotes.
WITH pairs AS (SELECT DISTINCT symbol FROM (SELECT symbol FROM bar_responses
                                            UNION ALL SELECT upper(trim(symbol)) FROM watchlist)
               WHERE contains(symbol, '/')),
series AS (SELECT symbol, count(*) AS n FROM (SELECT DISTINCT symbol, "interval" FROM bar_responses) GROUP BY symbol)
SELECT split_part(p.symbol, '/', 1) AS base, list_sort(list(p.symbol)) AS pairs,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS series
FROM pairs p LEFT JOIN series s USING (symbol)
GROUP BY 1 HAVING count(*) >= 2
