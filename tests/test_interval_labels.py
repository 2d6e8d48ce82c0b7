"""Downloads at any interval label become candles; the tracker's own labels stay strict."""

from __future__ import annotations

import datetime as dt

import pytest

from wickline.functions.timeframes import duration_ms, label_ms
from wickline.plans.equities import equity_alerts
from wickline.schemas import ALERT_LOG, STOCK_BARS, WATCHLIST

START = dt.datetime(2026, 3, 2)


def test_lengths_of_labels(spark):
    want = {"1m": 1, "30m": 30, "90m": 90, "2h": 120, "5d": 7200, "1w": 10080, "1wk": 10080, "1M": 44640, "3mo": 133920,
            "max": None, "": None, "m": None, "12": None}
    rows = spark.createDataFrame([(k,) for k in want], "interval string").withColumn("ms", label_ms("interval")).collect()
    assert {r[0]: r[1] and r[1] // 60_000 for r in rows} == want
    with pytest.raises(Exception, match="unknown timeframe label"):
        spark.createDataFrame([("30m",)], "interval string").select(duration_ms("interval")).collect()


def test_equity_alerts_know_when_a_bar_has_closed(spark):
    watch = spark.createDataFrame([("AB", "equity", START)], WATCHLIST)
    step = dt.timedelta(minutes=10)  # bars that overlap, so the second-newest can still be open
    bars = spark.createDataFrame([("AB", "30m", None, START + k * step, 1.0, 200.0, 0.5, 100.0 - k, 10) for k in range(20)], STOCK_BARS)
    second = int((START + 18 * step).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    ledger = spark.createDataFrame([], ALERT_LOG)
    for wait, alerts in ((29, 0), (30, 1)):
        assert equity_alerts(watch, bars, ledger, second + wait * 60_000).count() == alerts
