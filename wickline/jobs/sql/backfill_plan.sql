-- Page requests from each requested start to as_of, 700 candles a page.
WITH req AS (SELECT DISTINCT h.symbol, h."interval", h.since, CAST(t.minutes AS BIGINT) * 60000 * 700 AS step
             FROM history_pages h JOIN timeframes t ON t."interval" = h."interval"
             WHERE h.page_no = 0 AND h.since <= 1774828800000),
pages AS (SELECT symbol, "interval", since, step,
                 unnest(range(CAST(floor((1774828800000 - since) / step) AS BIGINT) + 1)) AS page_no FROM req)
SELECT symbol, "interval", since, CAST(page_no AS INTEGER) AS page_no, since + page_no * step AS page_start FROM pages
