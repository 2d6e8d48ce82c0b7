"""Oversold alerts for tracked equities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.text import RSI_UNDER_30
from wickline.functions.timeframes import label_ms
from wickline.functions.timeutil import DEFAULT_ZONE, to_timestamp_ms
from wickline.operators.indicators import rsi_full
from wickline.operators.scan import materialise
from wickline.operators.stored import KEY, nth_newest, oversold
from wickline.plans.alerts import new_alerts
from wickline.plans.ingest import tracked_series
from wickline.sources.equities import bar_time, stock_candles


def bars_of_period(bars: DataFrame, as_of: int, period: str) -> DataFrame:
    """Bars from ``period`` (such as ``1 month``) before ``as_of`` up to it, both ends included."""
    end = to_timestamp_ms(F.lit(as_of))
    return bars.filter(bar_time("Date", "Datetime").between(end - F.lit(period).cast("interval"), end))


def equity_alerts(watchlist: DataFrame, bars: DataFrame, ledger: DataFrame, as_of: int, period: str = "1 month",
                  threshold: float = 30.0, zone: str = DEFAULT_ZONE) -> DataFrame:
    """New oversold alerts over the bars of a look-back period.

    Returns and RSI start with the period, so earlier bars have no influence.
    Bars whose interval has no known length never count as closed.
    """
    tracked = tracked_series(watchlist).filter("asset_class = 'equity'").select(F.col("symbol").alias("Ticker"))
    bars = bars_of_period(bars, as_of, period).join(tracked, "Ticker", "left_semi")
    candles = materialise(stock_candles(bars).select(*KEY, "close"))
    closed = F.lit(as_of) >= F.col("open_time") + label_ms("interval")
    last = nth_newest(candles, 2).filter(closed).join(rsi_full(candles), KEY)
    return new_alerts(oversold(last, threshold).withColumn("local_time", F.lit(None).cast("string")),
                      ledger, RSI_UNDER_30, zone=zone)
