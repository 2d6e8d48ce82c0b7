"""The incremental indicator table equals a full panel and leaves old partitions alone."""

from __future__ import annotations

import glob
import re
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from wickline.operators import scan
from wickline.operators.indicators import indicator_panel
from wickline.operators.stored import latest_revisions
from wickline.plans.refresh import IndicatorStore, refresh_indicators
from wickline.sources.tables import read_table


def expected(log, panel: pd.DataFrame, since: int) -> pd.DataFrame:
    """The panel's rows from each series' first candle with a revision fetched at or after ``since``."""
    first = log.where(F.col("ingest_seq") >= since * 100).groupBy("symbol", "interval").agg(F.min("open_time").alias("first")).toPandas()
    found = panel.merge(first, on=["symbol", "interval"])
    return found[found.open_time >= found["first"]].drop(columns="first")


@pytest.fixture
def store(spark):
    return IndicatorStore(spark, tempfile.mkdtemp(prefix="wickline-refresh-"))


@pytest.mark.parametrize("which, bucket_rows", [("sf0001", 1024), ("odd", 11)])
def test_runs_in_any_order_equal_the_full_panel(spark, request, monkeypatch, store, which, bucket_rows):
    monkeypatch.setattr(scan, "DEFAULT_BUCKET_ROWS", bucket_rows)
    log = read_table(spark, request.getfixturevalue(which), "candle_log")
    panel = indicator_panel(latest_revisions(log)).toPandas()
    for since in (1774224000000, 1774600000000, 1774224000000, 0, 1900000000000):
        assert_same_rows(refresh_indicators(log, store, since).toPandas(), expected(log, panel, since))
        assert_same_rows(store.table().toPandas(), panel)


def test_old_partitions_are_neither_read_nor_written(spark, monkeypatch, sf0001, store):
    monkeypatch.setattr(scan, "DEFAULT_BUCKET_ROWS", 20)
    log = read_table(spark, sf0001, "candle_log").where("interval in ('5m', '15m')")
    first = log.agg(F.expr("percentile(ingest_seq, 0.9)")).first()[0] // 100
    refresh_indicators(log.where(F.col("ingest_seq") < first * 100), store, int(first))
    newest = {r[0]: r[1] for r in store.candles.partitions(store.states.newest()).groupBy("interval").agg(F.max("bucket")).collect()}
    damaged = 0
    for path in glob.glob(f"{store.candles.root}/rows/run=*/*/*/*.parquet"):
        interval, bucket = re.search(r"interval=(\w+)/bucket=(\d+)/", path).groups()
        if int(bucket) < newest[interval] - 20:  # far behind: no longer a Parquet file
            with open(path, "wb") as f:
                f.write(b"damaged on purpose")
            damaged += 1
    assert damaged
    changed = refresh_indicators(log, store, int(first))
    panel = indicator_panel(latest_revisions(log)).toPandas()
    assert_same_rows(changed.toPandas(), expected(log, panel, int(first)))
    runs = store.candles.partitions(store.states.newest()).groupBy("run").count().collect()
    assert len(runs) == 2


def test_no_revisions_give_no_rows(spark, sf0001, store):
    none = read_table(spark, sf0001, "candle_log").where("false")
    assert refresh_indicators(none, store, 5).count() == 0
