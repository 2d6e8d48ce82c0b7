-- Intraday equity bars flagged when Mexico City wall time is 18:00-01:59 or a weekend.
WITH t AS (SELECT DISTINCT Ticker AS ticker, "Interval" AS "interval", Datetime AS datetime
           FROM stock_bars WHERE Datetime IS NOT NULL),
l AS (SELECT *, timezone('America/Mexico_City', datetime) AS lt FROM t)
SELECT ticker, "interval", datetime, hour(lt) >= 18 OR hour(lt) < 2 OR dayofweek(lt) IN (0, 6) AS off_hours FROM l
