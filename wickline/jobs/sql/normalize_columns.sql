-- Equity downloads with lower-case column names.
SELECT Ticker AS ticker, "Interval" AS "interval", "Date" AS date, Datetime AS datetime, "Open" AS open,
       High AS high, Low AS low, "Close" AS close, Volume AS volume FROM stock_bars
