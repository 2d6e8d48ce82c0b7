"""Small helpers for written tables in the shared state folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table, or an empty one with ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(getattr(exc, "getCondition", lambda: "")() or exc):
            return spark.createDataFrame([], schema)
        raise


def write_batch(df: DataFrame, root: str, batch_id: int, by: Sequence[str] = ()) -> str:
    """Write ``df`` as batch ``batch_id`` of the table at ``root``, partitioned ``by`` columns if given.

    The batch lands in its own ``batch_id=`` folder and a retry overwrites
    exactly that folder, so a batch is written once however often it runs.
    """
    path = f"{root.rstrip('/')}/batch_id={int(batch_id)}"
    df.write.mode("overwrite").partitionBy(*by).parquet(path)
    return path
