"""The keyed candle table and the plain queries over it.

The stored table holds one row per (symbol, interval, open_time).  It is
folded from the revision log: every poll rewrites its newest candles, and the
revision with the greatest ``ingest_seq`` wins, NULL values included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numeric import is_missing, nan_to_null
from wickline.functions.timeframes import duration_ms
from wickline.operators.scan import previous, trailing
from wickline.schemas import CANDLE_COLUMNS

SERIES = ["symbol", "interval"]
KEY = ["symbol", "interval", "open_time"]


def latest_revisions(log: DataFrame, key: Sequence[str] = KEY, seq: str = "ingest_seq",
                     columns: Sequence[str] = CANDLE_COLUMNS) -> DataFrame:
    """One row per key: the revision with the greatest ``seq``, NULLs included.

    An aggregate, not a window: each task keeps one running winner per key,
    so replayed copies and old revisions are dropped before the shuffle.
    """
    key = list(key)
    others = [c for c in columns if c not in key]
    if not others:
        return log.select(*key).distinct()
    packed = log.groupBy(*key).agg(F.max_by(F.struct(*others), seq).alias("_r"))
    return packed.select(*key, *[F.col("_r")[c].alias(c) for c in others])


def newest_revisions(log: DataFrame, limit: int, keys: Sequence[str] = SERIES,
                     order: str = "open_time") -> DataFrame:
    """All revisions of the ``limit`` newest candles of every series.

    Taken from the log before it is folded: each task forwards only revisions
    of its newest candles, so the history behind them is never shuffled.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return log.withColumn("_rank", F.dense_rank().over(w)).filter(F.col("_rank") <= limit).drop("_rank")


def nth_newest(stored: DataFrame, n: int, keys: Sequence[str] = SERIES,
               order: str = "open_time") -> DataFrame:
    """The candle with the n-th greatest ``order`` of every series.

    Written as a rank filter so Spark inserts a partial group limit before the
    shuffle: each task forwards at most ``n`` rows per series.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return stored.withColumn("_rank", F.row_number().over(w)) \
                 .filter(F.col("_rank") == n).drop("_rank")


def newest(stored: DataFrame, limit: int, keys: Sequence[str] = SERIES,
           order: str = "open_time") -> DataFrame:
    """The ``limit`` newest candles of every series; shorter series whole."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return stored.withColumn("_rank", F.row_number().over(w)) \
                 .filter(F.col("_rank") <= limit).drop("_rank")


def closed(stored: DataFrame, as_of: int) -> DataFrame:
    """Candles whose end (open_time + duration) is at or before ``as_of``."""
    return stored.filter(F.lit(as_of) >= F.col("open_time") + duration_ms("interval"))


def oversold(stored: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Candles whose RSI is present and strictly below ``threshold``."""
    return stored.filter(~is_missing("rsi") & (F.col("rsi") < F.lit(threshold)))


def overbought(stored: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Candles whose RSI is present and strictly above ``threshold``."""
    return stored.filter(~is_missing("rsi") & (F.col("rsi") > F.lit(threshold)))


def screen(stored: DataFrame, as_of: int, intervals: Sequence[str]) -> DataFrame:
    """One row per symbol: the RSI of its second-newest candle at each of ``intervals``.

    Candles still open at ``as_of`` don't count.  ``oversold`` and
    ``overbought`` count the values below 30 and above 70; the most widely
    oversold symbols come first.
    """
    last = closed(nth_newest(stored.filter(F.col("interval").isin(*intervals)), 2), as_of)
    rsi = nan_to_null("rsi")
    wide = last.groupBy("symbol").agg(*[F.max(F.when(F.col("interval") == i, rsi)).alias(f"rsi_{i}") for i in intervals],
                                      F.count_if(rsi < 30).cast("int").alias("oversold"),
                                      F.count_if(rsi > 70).cast("int").alias("overbought"))
    return wide.orderBy(F.col("oversold").desc())


def latest_open_time(stored: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    return stored.groupBy(*keys).agg(F.max("open_time").alias("latest_open_time"))


def sufficient_history(stored: DataFrame, period: int = 14,
                       keys: Sequence[str] = SERIES) -> DataFrame:
    """Candles with a close per series, and whether an RSI of ``period`` is possible."""
    return stored.groupBy(*keys).agg(F.count("close").alias("candles")) \
                 .withColumn("sufficient", F.col("candles") >= period + 1)


def series_summary(stored: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    return stored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("candles"),
        F.min("open_time").alias("first_open_time"),
        F.max("open_time").alias("last_open_time"),
        F.min("low").alias("min_low"),
        F.max("high").alias("max_high"),
        F.max_by("close", "open_time").alias("last_close"),
        F.count_if(F.col("rsi").isNull()).alias("null_rsi"),
    )


def time_ordered(stored: DataFrame, keys: Sequence[str] = SERIES,
                 order: str = "open_time") -> DataFrame:
    """Position of every candle in its series, 1 for the oldest."""
    t = trailing(stored.select(*keys, order), keys, order)
    return t.select(*keys, order, (F.col("_pos") + 1).alias("position"))


def candle_gaps(stored: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Runs of missing candles between consecutive stored candles of a series."""
    t = trailing(stored.select(*keys, "open_time"), keys, "open_time", ["open_time"], k=2)
    d = duration_ms("interval")
    prev = previous("_trail", "open_time")
    diff = F.col("open_time") - prev
    return t.filter(prev.isNotNull() & (diff > d)).select(
        *keys,
        (prev + d).alias("gap_start"),
        (F.col("open_time") - d).alias("gap_end"),
        (F.floor(diff / d) - 1).cast("long").alias("missing"),
    )


def gap_pages(gaps: DataFrame, page_candles: int = 700) -> DataFrame:
    """Backfill page requests of at most ``page_candles`` candles covering each gap."""
    d = duration_ms("interval")
    pages = F.sequence(F.lit(0), F.floor((F.col("gap_end") - F.col("gap_start")) / (d * page_candles)).cast("int"))
    out = gaps.select("symbol", "interval", "gap_start", "gap_end",
                      F.posexplode(pages).alias("page_no", "_k"))
    start = F.col("gap_start") + F.col("page_no").cast("long") * d * page_candles
    end = F.least(start + d * (page_candles - 1), F.col("gap_end"))
    return out.select("symbol", "interval", "gap_start", F.col("page_no").cast("int"),
                      start.alias("page_start"), end.alias("page_end"),
                      ((end - start) / d + 1).cast("long").alias("candles"))


def read_range(stored: DataFrame, symbol: str, interval: str,
               start_open_time: int | None = None, end_open_time: int | None = None) -> DataFrame:
    """One series between optional inclusive bounds, ascending by open_time."""
    cond = (F.col("symbol") == symbol) & (F.col("interval") == interval)
    if start_open_time is not None:
        cond = cond & (F.col("open_time") >= start_open_time)
    if end_open_time is not None:
        cond = cond & (F.col("open_time") <= end_open_time)
    return stored.filter(cond).orderBy("open_time")
