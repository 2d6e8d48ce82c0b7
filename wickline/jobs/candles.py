"""Jobs over the stored candle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.numeric import is_missing, nan_to_null
from wickline.functions.text import alert_message
from wickline.functions.timeutil import (DEFAULT_ZONE, local_minute_text, local_wall_time,
                                         to_timestamp_ms, utc_calendar)
from wickline.jobs.common import DEFAULT_AS_OF, stored_candles
from wickline.operators import stored as S
from wickline.plans.repair import repaired_candles
from wickline.plans.upsert import CandleTable
from wickline.schemas import CANDLE_COLUMNS, CANDLE_LOG
from wickline.session import state_dir
from wickline.sources.tables import read_table


def upsert_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored candle table up to date with the revision log; only days with new revisions are written."""
    return CandleTable(spark, state_dir(spark, "candle_table", tables_dir)).upsert(read_table(spark, tables_dir, "candle_log"))


def candle_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision projected onto the ten table columns, NaN turned into NULL."""
    log = read_table(spark, tables_dir, "candle_log")
    doubles = {"open", "high", "low", "close", "volume", "rsi"}
    return log.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in CANDLE_COLUMNS])


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions with every value present; NaN counts as missing, infinity does not."""
    log = read_table(spark, tables_dir, "candle_log")
    cond = F.lit(True)
    for f in CANDLE_LOG.fields:
        cond = cond & (~is_missing(f.name) if f.dataType.typeName() == "double" else F.col(f.name).isNotNull())
    return log.filter(cond)


def closed_candles(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    return S.closed(stored_candles(spark, tables_dir), as_of)


def oversold_candles(spark: SparkSession, tables_dir: str, threshold: float = 30.0) -> DataFrame:
    return S.oversold(stored_candles(spark, tables_dir), threshold)


def sufficient_history(spark: SparkSession, tables_dir: str, period: int = 14) -> DataFrame:
    return S.sufficient_history(stored_candles(spark, tables_dir, ["close"]), period)


def latest_open_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_open_time(read_table(spark, tables_dir, "candle_log"))


def previous_candle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-newest candle of every series: the one the alert rule inspects."""
    return S.nth_newest(stored_candles(spark, tables_dir, newest=2), 2)


def gap_repair(spark: SparkSession, tables_dir: str, since: int = 0, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The stored table repaired with backfilled history from ``since`` on, written as a table of its own."""
    repaired = repaired_candles(read_table(spark, tables_dir, "candle_log"),
                                read_table(spark, tables_dir, "history_pages"), since, zone)
    path = f"{state_dir(spark, 'repaired_candles', tables_dir)}/since={int(since)}"
    repaired.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def last_n_candles(spark: SparkSession, tables_dir: str, limit: int = 30) -> DataFrame:
    return stored_candles(spark, tables_dir, newest=limit)


def time_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.time_ordered(stored_candles(spark, tables_dir, [])).orderBy("symbol", "interval", "position")


def read_candles(spark: SparkSession, tables_dir: str, symbol: str | None = None,
                 interval: str | None = None, start_open_time: int | None = None,
                 end_open_time: int | None = None) -> DataFrame:
    """One series between optional inclusive bounds.

    Without a series named, the first stored series (least symbol, then
    interval) is read, which keeps the job runnable on any table.
    """
    stored = stored_candles(spark, tables_dir)
    if symbol is None or interval is None:
        first = stored.groupBy().agg(F.min(F.struct("symbol", "interval")).alias("s")).first()["s"]
        if first is None:
            return stored.limit(0)
        symbol, interval = first["symbol"], first["interval"]
    return S.read_range(stored, symbol, interval, start_open_time, end_open_time)


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.series_summary(stored_candles(spark, tables_dir, ["low", "high", "close", "rsi"]))


def candle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.candle_gaps(stored_candles(spark, tables_dir, []))


def gap_backfill_plan(spark: SparkSession, tables_dir: str, page_candles: int = 700) -> DataFrame:
    return S.gap_pages(S.candle_gaps(stored_candles(spark, tables_dir, [])), page_candles)


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = utc_calendar("open_time")
    return stored_candles(spark, tables_dir, []).select(
        "symbol", "interval", "open_time", *[c.alias(n) for n, c in parts.items()])


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_candles(spark, tables_dir, []).select(
        "symbol", "interval", "open_time", to_timestamp_ms("open_time").alias("timestamp"))


def local_time(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return stored_candles(spark, tables_dir, []).select(
        "symbol", "interval", "open_time",
        local_wall_time("open_time", zone).alias("local_ts"),
        local_minute_text("open_time", zone).alias("local_text"))


def timeframe_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration of every timeframe label used by stored candles, from the timeframe table.

    A label the timeframe table lacks raises an error.
    """
    labels = read_table(spark, tables_dir, "candle_log").select("interval").distinct()
    frames = read_table(spark, tables_dir, "timeframes")
    joined = labels.join(frames, "interval", "left")
    minutes = F.when(F.col("minutes").isNotNull(), F.col("minutes")).otherwise(
        F.raise_error(F.concat(F.lit("unknown timeframe label: "), F.col("interval"))))
    return joined.select("interval", (minutes.cast("long") * 60000).alias("duration_ms"))


def alert_message_job(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The three-line alert text for every stored candle that has an RSI."""
    stored = stored_candles(spark, tables_dir, ["rsi", "local_time"]).filter(F.col("rsi").isNotNull())
    local = F.coalesce(F.col("local_time"), local_minute_text("open_time", zone))
    return stored.select("symbol", "interval", "open_time",
                         alert_message("symbol", "interval", local, "rsi").alias("message"))
