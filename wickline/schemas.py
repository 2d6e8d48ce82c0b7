"""Explicit schemas of the landed tables and of the stored candle table.

Landed data is always read with these schemas, never inferred, so a file with
a drifted type fails loudly at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

BARS = T.ArrayType(T.ArrayType(T.DoubleType()))

TRADES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("tick_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.DoubleType()),
])

BAR_RESPONSES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("fetched_at", T.LongType()),
    T.StructField("bars", BARS),
    T.StructField("error", T.StringType()),
])

HISTORY_PAGES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("since", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.LongType()),
    T.StructField("bars", BARS),
])

CANDLE_COLUMNS = ["symbol", "interval", "open_time", "open", "high", "low",
                  "close", "volume", "rsi", "local_time"]
VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]

CANDLES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("open_time", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("rsi", T.DoubleType()),
    T.StructField("local_time", T.StringType()),
])

CANDLE_LOG = T.StructType(CANDLES.fields + [T.StructField("ingest_seq", T.LongType())])

ALERT_LOG = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("open_time", T.LongType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

STOCK_BARS = T.StructType([
    T.StructField("Ticker", T.StringType()),
    T.StructField("Interval", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Datetime", T.TimestampType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
])

WATCHLIST = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

TIMEFRAMES = T.StructType([
    T.StructField("interval", T.StringType()),
    T.StructField("minutes", T.IntegerType()),
])

LANDED = {
    "trades": TRADES,
    "bar_responses": BAR_RESPONSES,
    "history_pages": HISTORY_PAGES,
    "candle_log": CANDLE_LOG,
    "alert_log": ALERT_LOG,
    "stock_bars": STOCK_BARS,
    "watchlist": WATCHLIST,
    "timeframes": TIMEFRAMES,
}
