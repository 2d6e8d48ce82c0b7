"""Stored tables that change by parts: day-wise upserts, the ledger by day, lake commits and time ranges."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from wickline.functions.timeutil import DAY_MS
from wickline.operators.stored import latest_revisions
from wickline.plans import alerts as A
from wickline.plans.upsert import CandleTable
from wickline.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_upsert_writes_only_days_with_new_revisions(spark, request, which):
    log = read_table(spark, request.getfixturevalue(which), "candle_log")
    root = tempfile.mkdtemp(prefix="wickline-upsert-")
    table = CandleTable(spark, root)
    last = log.agg(F.max("open_time")).first()[0] // DAY_MS * DAY_MS
    older = log.where(F.col("open_time") < last)
    for state, days in [(older, None), (log, 1), (log, 0), (older, 0)]:
        runs = len(os.listdir(f"{root}/candles/rows")) if days is not None else 0
        assert_same_rows(table.upsert(state).toPandas(), latest_revisions(state).toPandas())
        written = sorted(glob.glob(f"{root}/candles/rows/run=*"), key=lambda p: int(p.rsplit("=", 1)[1]))[runs:]
        if days is not None:
            assert sum(len(glob.glob(f"{p}/day=*")) for p in written) == days


def test_late_revision_of_an_old_day_is_found(spark):
    schema = "symbol string, interval string, open_time long, open double, high double, low double, close double, " \
             "volume double, rsi double, local_time string, ingest_seq long"
    row = lambda at, close, seq: ("A", "1h", at, 1.0, 1.0, 1.0, close, 1.0, None, None, seq)
    rows = [row(0, 1.0, 10), row(5 * DAY_MS, 2.0, 90), row(None, 3.0, 5)]
    table = CandleTable(spark, tempfile.mkdtemp(prefix="wickline-late-"))
    table.upsert(spark.createDataFrame(rows, schema))
    found = table.upsert(spark.createDataFrame([*rows, row(0, 7.0, 20)], schema))
    assert {r.open_time: r.close for r in found.collect()} == {None: 3.0, 0: 7.0, 5 * DAY_MS: 2.0}
    assert table.upsert(spark.createDataFrame([], schema)).count() == 0


def test_ledger_is_read_for_the_days_of_candidates(spark):
    store = A.AlertStore(spark, tempfile.mkdtemp(prefix="wickline-ledger-"))
    key = "symbol string, interval string, open_time long, rsi double"
    alert = lambda rows: (spark.createDataFrame(rows, key).withColumn("alert_type", F.lit(A.RSI_UNDER_30))
                          .withColumn("local_time", F.lit("")).withColumn("message", F.lit("")))
    store.record(alert([("A", "1h", d * DAY_MS, 20.0) for d in range(5)]), 1)
    path = f"{store.root}/candidates"
    spark.createDataFrame([("A", "1h", 3 * DAY_MS, 20.0), ("B", "1h", 3 * DAY_MS, 20.0)], key).write.parquet(path)
    new = A.unsent(spark.read.parquet(path).where("rsi < 30"), store.ledger())
    assert [r["symbol"] for r in new.collect()] == ["B"]
    assert "dynamicpruning" in new._jdf.queryExecution().executedPlan().toString().lower()
