"""The bucketed scans give the same answers when series are cut into many
tiny buckets and recursion chunks, as a very long series would be."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tests.test_sequential_rules import test_adx_matches_row_by_row
from wickline.operators import scan

SCAN_JOBS = ["rsi", "wilder_averages", "rsi_zero_seeded", "rsi_poll_window", "rsi_stored_window",
             "rsi_window_drift", "bollinger_bands", "local_minimum", "log_returns", "time_ordered",
             "candle_gaps", "equity_rsi", "history_backfill", "stock_candles"]


@pytest.fixture
def tiny_chunks(monkeypatch):
    monkeypatch.setattr(scan, "DEFAULT_BUCKET_ROWS", 3)
    monkeypatch.setattr(scan, "_EXPONENT_BUDGET", 0.3)
    assert scan.chunk_rows(13 / 14) == 4


def test_tiny_buckets_adx(spark, request, tiny_chunks):
    test_adx_matches_row_by_row(spark, request, "odd")


@pytest.mark.parametrize("reverse", [False, True])
def test_running_values_carried_in_two_levels(spark, reverse):
    values = [5, None, 3, 9, 1, None, 12, 2, 2, 11, 4, 0]
    rows = spark.createDataFrame(list(enumerate(values)), "at long, x long")
    got = scan.running(rows, [], ["at"], F.floor(F.col("at") / 2), "x", reverse=reverse, span=F.floor(F.col("_bucket") / 2))
    for r in got.collect():
        seen = values[r["at"]:] if reverse else values[:r["at"] + 1]
        assert r["_running"] == max(v for v in seen if v is not None)
