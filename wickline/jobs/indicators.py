"""Indicator jobs over the stored candle table and over equity candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs.common import stored_candles
from wickline.operators import indicators as I
from wickline.plans.refresh import IndicatorStore, refresh_indicators
from wickline.session import state_dir
from wickline.sources.tables import read_table


def log_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.log_returns(stored_candles(spark, tables_dir, ["close"]))


def wilder_averages(spark: SparkSession, tables_dir: str, period: int = 14) -> DataFrame:
    return I.wilder_averages(stored_candles(spark, tables_dir, ["close"]), period)


def rsi(spark: SparkSession, tables_dir: str, period: int = 14) -> DataFrame:
    """Full-history RSI of every stored candle, exact however long the series."""
    return I.rsi_full(stored_candles(spark, tables_dir, ["close"]), period)


def rsi_full_history_approx(spark: SparkSession, tables_dir: str, period: int = 14) -> DataFrame:
    """Full-history RSI for very long series.

    The chunked recursion already splits long series across tasks and is
    exact, so it serves within any error bound.
    """
    return I.rsi_full(stored_candles(spark, tables_dir, ["close"]), period)


def rsi_poll_window(spark: SparkSession, tables_dir: str, period: int = 14, lookback: int = 28) -> DataFrame:
    """RSI each candle had when alerted: newest 28 closes, as one 30-candle poll sees them."""
    return I.rsi_lookback(stored_candles(spark, tables_dir, ["close"]), period, lookback)


def rsi_stored_window(spark: SparkSession, tables_dir: str, period: int = 14, lookback: int = 15) -> DataFrame:
    """RSI that finally stays stored: newest 15 closes."""
    return I.rsi_lookback(stored_candles(spark, tables_dir, ["close"]), period, lookback)


def rsi_zero_seeded(spark: SparkSession, tables_dir: str, period: int = 14) -> DataFrame:
    return I.rsi_zero_seeded(stored_candles(spark, tables_dir, ["close"]), period)


def adx(spark: SparkSession, tables_dir: str, period: int = 14) -> DataFrame:
    return I.adx(stored_candles(spark, tables_dir, ["high", "low", "close"]), period)


def bollinger_bands(spark: SparkSession, tables_dir: str, window: int = 20, width: float = 2.0) -> DataFrame:
    return I.bollinger_bands(stored_candles(spark, tables_dir, ["close"]), window, width)


def local_minimum(spark: SparkSession, tables_dir: str, window: int = 20) -> DataFrame:
    return I.local_minimum(stored_candles(spark, tables_dir, ["close"]), window)


def price_quantiles(spark: SparkSession, tables_dir: str,
                    quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    return I.price_quantiles(stored_candles(spark, tables_dir, ["close"]), quantiles)


def indicator_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.indicator_panel(stored_candles(spark, tables_dir, ["high", "low", "close"]))


def indicator_refresh(spark: SparkSession, tables_dir: str, since: int = 1774224000000) -> DataFrame:
    """Update the stored indicator table with revisions fetched since ``since`` (epoch ms).

    Returns the indicators of every candle at or after a revised one of its series; the saved state of
    earlier runs stands for the history before.
    """
    return refresh_indicators(read_table(spark, tables_dir, "candle_log"),
                              IndicatorStore(spark, state_dir(spark, "indicators", tables_dir)), since)


def rsi_window_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.rsi_window_drift(stored_candles(spark, tables_dir, ["close"]))
