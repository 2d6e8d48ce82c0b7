"""Pieces shared by the streaming jobs."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def landed_glob(tables_dir: str, name: str) -> str:
    """A file-stream path for one landed table.

    File streams watch a folder or a glob.  A landed table here is a single
    file, so the pattern brackets its first letter: it is a glob that matches
    exactly that file (and any later file landed under the same name).
    """
    return posixpath.join(tables_dir.rstrip("/"), f"[{name[0]}]{name[1:]}.parquet")


def read_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


@contextmanager
def map_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk, which states with many entries per key need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
