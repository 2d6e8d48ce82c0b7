"""Repair of the stored candle table with backfilled history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.text import base_symbol
from wickline.functions.timeutil import DEFAULT_ZONE, local_minute_text
from wickline.operators.indicators import rsi_full
from wickline.operators.scan import materialise
from wickline.operators.stored import KEY
from wickline.sources.exchange import BAR_FIELDS
from wickline.sources.history import page_bars


def repaired_candles(log: DataFrame, pages: DataFrame, since: int = 0, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One candle per key from the revision log and the backfill pages, with RSI anew.

    All values of a candle come from the source that fetched it last; on a tie
    from the log, then from the pair that sorts last.  Revisions and pages are
    reconciled in one aggregate, so old ones go before the shuffle.
    """
    none = F.lit(0).cast("long")
    stored = log.select(*KEY, F.struct(*BAR_FIELDS, F.lit("stored").alias("source")).alias("candle"),
                        F.struct(F.floor(F.col("ingest_seq") / 100).cast("long").alias("fetched_at"),
                                 F.lit(1).alias("log"), F.col("ingest_seq").alias("revision"),
                                 F.lit("").alias("pair"), none.alias("page")).alias("rank"))
    filled = page_bars(pages).filter(F.col("b.open_time") >= since).select(
        base_symbol("symbol").alias("symbol"), "interval", F.col("b.open_time").alias("open_time"),
        F.struct(*[F.col(f"b.{c}").alias(c) for c in BAR_FIELDS], F.lit("backfill").alias("source")).alias("candle"),
        F.struct("fetched_at", F.lit(0).alias("log"), none.alias("revision"),
                 F.col("symbol").alias("pair"), F.col("page_no").cast("long").alias("page")).alias("rank"))
    candles = materialise(stored.unionByName(filled).groupBy(*KEY).agg(F.max_by("candle", "rank").alias("candle"))
                          .select(*KEY, "candle.*"))
    return candles.join(rsi_full(candles), KEY, "left").select(
        *KEY, *BAR_FIELDS, "rsi", local_minute_text("open_time", zone).alias("local_time"), "source")
