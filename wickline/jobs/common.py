"""Inputs shared by many jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.stored import KEY, latest_revisions, newest_revisions
from wickline.schemas import CANDLE_COLUMNS
from wickline.sources.tables import read_table

# A run "now" that covers the landed period: 2026-03-30 00:00 UTC.
DEFAULT_AS_OF = 1774828800000


def stored_candles(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None,
                   newest: int | None = None) -> DataFrame:
    """The keyed candle table: newest revision of every key of the revision log.

    ``columns`` names the value columns a job needs (default: all).  The fold
    packs them into one struct per key, which Catalyst cannot prune, so jobs
    name them and the scan reads only those.  With ``newest`` given, only that
    many of each series' newest candles are folded and returned.
    """
    keep = [c for c in CANDLE_COLUMNS if columns is None or c in KEY or c in columns]
    log = read_table(spark, tables_dir, "candle_log").select(*keep, "ingest_seq")
    return latest_revisions(log if newest is None else newest_revisions(log, newest), columns=keep)
