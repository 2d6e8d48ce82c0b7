"""The keyed candle table on disk, kept current by rewriting only days with new revisions.

A run compares, per UTC day, the number and a checksum of the log's revisions
with those of the run before.  Only days that differ are folded and written;
all others stay as they are.  The new state becomes visible at once, at the
end: a failed run leaves the table as it was, and its repetition writes the
same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.functions.timeutil import DAY_MS, utc_day
from wickline.operators.stored import KEY, latest_revisions
from wickline.schemas import CANDLE_COLUMNS, CANDLES
from wickline.sources.files import read_parquet_or_empty
from wickline.sources.snapshots import Snapshots

_DAY = T.StructField("day", T.LongType())
_MARKS = T.StructType([_DAY, T.StructField("revisions", T.LongType()), T.StructField("checksum", T.LongType())])


class CandleTable:
    """The table under one folder; ``upsert`` brings it up to date with a revision log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.days = Snapshots(spark, f"{self.root}/candles", T.StructType([*CANDLES.fields, _DAY]), ["day"])

    def read(self) -> DataFrame:
        """The candles as the last complete run left them."""
        return self.days.read(self.days.newest()).select(*CANDLE_COLUMNS)

    def _marks(self, run: int) -> DataFrame:
        return read_parquet_or_empty(self.spark, f"{self.root}/marks/run={run}", _MARKS)

    def upsert(self, log: DataFrame) -> DataFrame:
        """Fold new revisions of ``log`` into the table and return it.

        Revisions are told apart by key and ``ingest_seq``; they can arrive in
        any order.  Days that the log no longer holds leave the table.
        """
        before = self.days.newest() or 0
        run = before + 1
        # Candles without a time share the first day's partition.
        log = log.withColumn("day", F.coalesce(utc_day("open_time"), F.lit(0).cast("long")))
        marks = log.groupBy("day").agg(F.count(F.lit(1)).alias("revisions"),
                                       F.bit_xor(F.xxhash64(*KEY, "ingest_seq")).alias("checksum"))
        marks.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/marks/run={run}")
        changed = self._marks(run).exceptAll(self._marks(before)).select("day")
        gone = self._marks(before).join(self._marks(run), "day", "left_anti").select("day")
        first, last = changed.agg(F.min("day"), F.max("day")).first()
        if first is None and gone.isEmpty():
            return self.read()
        if first is None:
            new = log.where(F.lit(False))
        else:  # the bounds reach the scan, which skips files and row groups outside them
            within = F.col("open_time").between(first * DAY_MS, (last + 1) * DAY_MS - 1) | F.col("open_time").isNull()
            new = log.where(within).join(changed, "day", "left_semi")
        rows = latest_revisions(new, key=["day", *KEY], columns=["day", *CANDLE_COLUMNS])
        self.days.replace(rows, before, run, gone)
        return self.read()
