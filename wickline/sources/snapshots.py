"""Partitioned tables that change by whole partitions, with every state readable.

A run writes the partitions it changed under its own number and then, as one
small file, the list of all partitions with the run that last wrote each.
Readers go by the newest list, so a failed or repeated run never shows half a
change, and partitions without changes are neither read nor written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.sources.files import read_parquet_or_empty


class Snapshots:
    """One table under ``root``, partitioned by ``by`` (the last columns of ``schema``)."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, by: Sequence[str]):
        self.spark, self.root, self.by = spark, root.rstrip("/"), list(by)
        self.schema = schema
        self._stored = T.StructType([*schema.fields, T.StructField("run", T.LongType())])
        keys = [f for f in schema.fields if f.name in self.by]
        self._lists = T.StructType([*keys, T.StructField("run", T.LongType()), T.StructField("upto", T.LongType())])

    def newest(self, upto: int | None = None) -> int | None:
        """Number of the last complete run, at or before ``upto`` if given."""
        lists = read_parquet_or_empty(self.spark, f"{self.root}/lists", self._lists)
        return (lists if upto is None else lists.where(F.col("upto") <= upto)).agg(F.max("upto")).first()[0]

    def partitions(self, run: int | None) -> DataFrame:
        """The partitions of the table as ``run`` left it, with the run that wrote each."""
        lists = read_parquet_or_empty(self.spark, f"{self.root}/lists", self._lists)
        return lists.where(F.lit(False) if run is None else (F.col("upto") == run) & F.col("run").isNotNull()).drop("upto")

    def read(self, run: int | None) -> DataFrame:
        """The table as ``run`` left it (empty for None); filters on partition columns skip the rest."""
        rows = read_parquet_or_empty(self.spark, f"{self.root}/rows", self._stored)
        return rows.join(self.partitions(run), ["run", *self.by], "left_semi").select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, before: int | None, run: int, gone: DataFrame | None = None) -> None:
        """Make ``run`` from ``before``: all partitions that occur in ``rows`` hold these rows only.

        Partitions listed in ``gone`` leave the table.  A large partition is
        written by several tasks, small ones share a task.
        """
        rows = rows.select(*self.schema.fieldNames())
        rows.hint("rebalance", *[F.col(c) for c in self.by]).write.mode("overwrite").partitionBy(*self.by).parquet(f"{self.root}/rows/run={run}")
        written = read_parquet_or_empty(self.spark, f"{self.root}/rows", self._stored).where(F.col("run") == run).select(*self.by).distinct()
        kept = self.partitions(before).join(written, self.by, "left_anti")
        if gone is not None:
            kept = kept.join(gone, self.by, "left_anti")
        # A row without a run marks the list as written, also when the table is empty.
        marker = self.spark.createDataFrame([(None,) * len(kept.columns)], kept.schema)
        (kept.unionByName(written.withColumn("run", F.lit(run).cast("long"))).unionByName(marker).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/lists/upto={run}"))
