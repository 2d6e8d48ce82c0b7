"""Streaming jobs over the landed tables, run until the landed files are consumed.

Each job keeps its checkpoint and output under the shared state folder; a
second run resumes from the checkpoint, finds nothing new and returns the
same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.timeutil import DEFAULT_ZONE
from wickline.plans.alerts import DEFAULT_BOT_NAME
from wickline.session import state_dir, use_utc
from wickline.sources.tables import read_table
from wickline.streaming import candles as SC
from wickline.streaming import trades as ST
from wickline.streaming.common import landed_glob


def stream_dedup_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade of the feed once, late ones included."""
    use_utc(spark)
    root = state_dir(spark, "stream_dedup_trades", tables_dir)
    return ST.run_dedup(spark, landed_glob(tables_dir, "trades"), f"{root}/out", f"{root}/checkpoint")


def stream_candles(spark: SparkSession, tables_dir: str, intervals: tuple[str, ...] = ("1m", "5m", "1h"),
                   lateness_days: float = 3) -> DataFrame:
    """Candles of the trade feed, each as last emitted."""
    use_utc(spark)
    root = state_dir(spark, "stream_candles", tables_dir)
    return ST.run_candles(spark, landed_glob(tables_dir, "trades"), f"{root}/out", f"{root}/checkpoint",
                          intervals, dt.timedelta(days=lateness_days))


def stream_ingest(spark: SparkSession, tables_dir: str, period: int = 14, zone: str = DEFAULT_ZONE) -> DataFrame:
    root = state_dir(spark, "stream_ingest", tables_dir)
    return SC.run_ingest_stream(spark, landed_glob(tables_dir, "bar_responses"), root, period, zone)


def stream_rsi(spark: SparkSession, tables_dir: str, period: int = 14, lookback: int = 28) -> DataFrame:
    root = state_dir(spark, "stream_rsi", tables_dir)
    return SC.run_rsi_stream(spark, landed_glob(tables_dir, "candle_log"), root, period, lookback)


def stream_alerts(spark: SparkSession, tables_dir: str, as_of: int | None = None, threshold: float = 30.0,
                  zone: str = DEFAULT_ZONE, bot_name: str = DEFAULT_BOT_NAME) -> DataFrame:
    root = state_dir(spark, "stream_alerts", tables_dir)
    return SC.run_alert_stream(spark, landed_glob(tables_dir, "candle_log"), root,
                               read_table(spark, tables_dir, "alert_log"), as_of, threshold, zone, bot_name)
