"""Scans of the landed tables, always with an explicit schema."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from wickline.schemas import LANDED
from wickline.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``tables_dir`` with its declared schema."""
    use_utc(spark)
    return spark.read.schema(LANDED[name]).parquet(table_path(tables_dir, name))
