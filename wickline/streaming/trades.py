"""Trade streams: exactly-once de-duplication and tumbling candles.

Redelivered trades share (symbol, tick_id) and are equal in all columns, so
copies have the same trade day.  Every micro-batch is compared with the trades
stored for its days and adds only new ones, however late they come; nothing is
kept in memory between batches.  A micro-batch writes folders named after it,
which a retry replaces.

Candles are kept so that more trades can be added: with the time and number of
their first and last trade.  A micro-batch adds its trades to the candles that
the one before left open, closes those whose end the newest trade time seen has
passed by the allowed lateness, and hands on the rest.  A trade that falls into
a closed candle is added to its last emission, which is emitted again; the last
emission counts.  No batch goes back to earlier trades.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.functions.timeframes import TIMEFRAME_MINUTES, duration_ms
from wickline.functions.timeutil import millis_of
from wickline.operators.ticks import TRADE_KEY, candle_starts, merge_candles, partial_candles, valid_price
from wickline.schemas import TRADES
from wickline.sources.files import read_parquet_or_empty
from wickline.streaming.common import read_stream, run_to_end

CANDLE_COLUMNS = ["symbol", "interval", "open_time", "open", "high", "low", "close", "volume", "trades"]
CANDLE_KEY = ["symbol", "interval", "open_time"]
_STORED = T.StructType([*TRADES.fields, T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType())])
_TRADE = T.StructType([T.StructField("ms", T.LongType()), T.StructField("tick_id", T.LongType())])
_CANDLES = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("interval", T.StringType()), T.StructField("open_time", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume")], T.StructField("trades", T.LongType()),
    T.StructField("first", _TRADE), T.StructField("last", _TRADE), T.StructField("closed", T.BooleanType()),
    T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())])
PARTIAL = [*CANDLE_COLUMNS, "first", "last"]
_SEEN = T.StructType([T.StructField("newest", T.LongType()), T.StructField("batch_id", T.LongType())])


def _stored(spark: SparkSession, out: str) -> DataFrame:
    return read_parquet_or_empty(spark, out, _STORED)


def store_new(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Add the trades of a micro-batch that are not stored yet; returns them as stored."""
    spark = batch.sparkSession
    batch = batch.withColumn("day", F.to_date("ts")).persist()
    days = [r[0] for r in batch.select("day").distinct().collect()]
    known = _stored(spark, out).where((F.col("batch_id") != batch_id) & F.col("day").isin(days)).select("day", *TRADE_KEY)
    (batch.dropDuplicates(TRADE_KEY).join(known, ["day", *TRADE_KEY], "left_anti").select(*TRADES.fieldNames(), "day")
     .write.mode("overwrite").partitionBy("day").parquet(f"{out}/batch_id={batch_id}"))
    batch.unpersist()
    return _stored(spark, out).where(F.col("batch_id") == batch_id)


def run_dedup(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Every (symbol, tick_id) of the stream once, late ones included."""
    query = (read_stream(spark, source, TRADES, max_files).writeStream
             .foreachBatch(lambda batch, batch_id: store_new(batch, batch_id, out) and None)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return _stored(spark, out).select(*TRADES.fieldNames())


def run_candles(spark: SparkSession, source: str, out: str, checkpoint: str,
                intervals: Sequence[str] = ("1m", "5m", "1h"), lateness: dt.timedelta = dt.timedelta(days=3),
                max_files: int | None = None) -> DataFrame:
    """Candles of all trades of the stream, each as last emitted.

    Under ``out`` lie the valid trades, the newest trade time each micro-batch
    had seen, and the candles that it closed or left open.
    """
    for label in intervals:
        if label not in TIMEFRAME_MINUTES:
            raise ValueError(f"unknown timeframe label: {label}")
    late = int(lateness.total_seconds() * 1000)
    candles = lambda: read_parquet_or_empty(spark, f"{out}/candles", _CANDLES)

    def newest_before(batch_id: int | None) -> int | None:
        seen = read_parquet_or_empty(spark, f"{out}/seen", _SEEN)
        seen = seen if batch_id is None else seen.where(F.col("batch_id") < batch_id)
        return seen.agg(F.max("newest")).first()[0]

    def emit(batch: DataFrame, batch_id: int) -> None:
        fresh = store_new(batch, batch_id, f"{out}/trades")
        times = [t for t in (newest_before(batch_id), fresh.agg(F.max(millis_of("ts"))).first()[0]) if t is not None]
        if not times:
            return
        found = partial_candles(fresh, intervals)
        day = F.to_date(F.timestamp_millis("open_time"))
        if len(times) > 1:
            # Closed before this batch: a few days, as trades are seldom that late.
            before = times[0] - late
            again = candle_starts(fresh.where(millis_of("ts") < before), intervals) \
                .where(F.col("open_time") + duration_ms("interval") <= before).persist()
            days = [r[0] for r in again.select(day).distinct().collect()]
            emitted = _last(candles().where(F.col("closed") & (F.col("batch_id") < batch_id) & F.col("day").isin(days))
                            .join(again, CANDLE_KEY, "left_semi"))
            left_open = candles().where(~F.col("closed") & (F.col("batch_id") == batch_id - 1)).select(*PARTIAL)
            found = found.unionByName(emitted).unionByName(left_open)
        if len(times) > 1 or any(60 % TIMEFRAME_MINUTES[label] for label in intervals):
            found = merge_candles(found).withColumn("day", day).hint("rebalance", "day")
        closed = F.col("open_time") + duration_ms("interval") <= max(times) - late
        (found.withColumns({"closed": closed, "day": day})
         .write.mode("overwrite").partitionBy("closed", "day").parquet(f"{out}/candles/batch_id={batch_id}"))
        (spark.createDataFrame([(max(times),)], "newest long").coalesce(1)
         .write.mode("overwrite").parquet(f"{out}/seen/batch_id={batch_id}"))

    stream = read_stream(spark, source, TRADES, max_files).filter(F.col("ts").isNotNull() & valid_price())
    run_to_end(stream.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    found = candles()
    last_batch = found.agg(F.max("batch_id")).first()[0]
    still_open = found.where(~F.col("closed") & (F.col("batch_id") == F.lit(last_batch)))
    closed = found.where("closed")
    # Only on days that several batches closed candles of can a candle have several emissions.
    batches = closed.select("day", "batch_id").distinct().groupBy("day").count().where("count > 1")
    days = [r["day"] for r in batches.collect()]
    once = closed.where(~F.col("day").isin(days)).select(*PARTIAL)
    return once.unionByName(_last(closed.where(F.col("day").isin(days)))).unionByName(still_open.select(*PARTIAL)).select(*CANDLE_COLUMNS)


def _last(emissions: DataFrame) -> DataFrame:
    """Every candle as emitted last."""
    values = [c for c in PARTIAL if c not in CANDLE_KEY]
    return emissions.groupBy(*CANDLE_KEY).agg(F.max_by(F.struct(*values), "batch_id").alias("c")).select(*CANDLE_KEY, "c.*")
