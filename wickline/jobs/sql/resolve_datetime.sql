-- One datetime per equity bar (Date at midnight UTC, else Datetime), with UTC hour and minute.
WITH t AS (SELECT Ticker AS ticker, "Interval" AS "interval",
                  coalesce(timezone('UTC', CAST("Date" AS TIMESTAMP)), Datetime) AS datetime FROM stock_bars)
SELECT ticker, "interval", datetime, CAST(hour(timezone('UTC', datetime)) AS INTEGER) AS hour,
       CAST(minute(timezone('UTC', datetime)) AS INTEGER) AS minute FROM t
