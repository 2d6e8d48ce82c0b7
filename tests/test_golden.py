"""Worked examples: seven candles with every window 3, a two-poll replay,
and the edge cases of each rule.  The expected values follow from the
indicator definitions by hand."""

from __future__ import annotations

import json
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from wickline.functions.text import fixed2
from wickline.functions.timeutil import epoch_millis, local_minute_text, off_hours
from wickline.functions.numeric import round_exact
from wickline.operators import indicators as I
from wickline.operators import stored as S
from wickline.plans import alerts as A
from wickline.plans import ingest as P
from wickline.schemas import ALERT_LOG, BAR_RESPONSES, CANDLE_LOG, WATCHLIST

T0 = 1704067200000
HOUR = 3_600_000
CLOSES = [10, 12, 11, 14, 13, 9, 10]


@pytest.fixture(scope="module")
def seven(spark):
    rows = [("BTC", "1h", T0 + i * HOUR, float(c), float(c + 1), float(c - 1), float(c))
            for i, c in enumerate(CLOSES)]
    return spark.createDataFrame(rows, "symbol string, interval string, open_time long, open double, "
                                       "high double, low double, close double")


def _col(df, name):
    return [r[name] for r in df.orderBy("open_time").collect()]


def _close(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g is not None and math.isclose(g, w, abs_tol=1e-6)


def test_seven_candle_indicators(seven):
    _close(_col(I.log_returns(seven), "returns"),
           [None, 0.182322, -0.087011, 0.241162, -0.074108, -0.367725, 0.105361])
    _close(_col(I.rsi_full(seven, 3), "rsi"), [89.473684, 72.340426, 33.663366, 44.742268])
    _close(_col(I.rsi_lookback(seven, 3, 4), "rsi"), [89.473684, 46.153846, 46.153846, 20.0])
    _close(_col(I.rsi_zero_seeded(seven, 3), "rsi"), [57.142857, 85.365854, 64.220183, 25.830258, 39.412208])
    adx = I.adx(seven, 3)
    _close(_col(adx, "plus_di"), [0, 0, 0, 0, 41.666667, 21.505376, 27.916667])
    _close(_col(adx, "minus_di"), [0, 0, 0, 0, 20.833333, 49.462366, 38.333333])
    _close(_col(adx, "adx"), [0, 0, 0, 0, 0, 46.464646, 36.217521])
    bb = I.bollinger_bands(seven, 3)
    _close(_col(bb, "bb_upper"), [None, None, 12.632993, 14.827772, 15.161105, 16.320494, 14.066013])
    _close(_col(bb, "bb_lower"), [None, None, 9.367007, 9.838895, 10.172228, 7.679506, 7.267320])
    assert _col(I.local_minimum(seven, 3), "is_local_min") == [False] * 5 + [True, False]
    q = I.price_quantiles(seven).first()
    assert (q["q25"], q["q50"], q["q75"]) == (10.0, 11.0, 12.5)


def _series(spark, closes):
    rows = [("X", "1h", T0 + i * HOUR, float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, interval string, open_time long, close double")


def test_rsi_edges(spark):
    assert _col(I.rsi_full(_series(spark, range(20))), "rsi")[-1] == 100.0
    assert _col(I.rsi_full(_series(spark, range(20, 0, -1))), "rsi")[-1] == 0.0
    assert I.rsi_full(_series(spark, [5.0] * 20)).count() == 0
    assert I.rsi_full(_series(spark, range(14))).count() == 0
    assert I.rsi_full(_series(spark, range(15))).count() == 1
    assert I.rsi_zero_seeded(_series(spark, [5.0] * 20)).first()["rsi"] == 100.0


def test_local_minimum_ties(spark):
    assert _col(I.local_minimum(_series(spark, [5, 5, 5]), 3), "is_local_min") == [False, False, True]


def test_nth_newest_needs_two_candles(spark):
    assert S.nth_newest(_series(spark, [1.0]), 2).count() == 0


def test_oversold_boundaries(spark):
    df = spark.createDataFrame([("X", "1h", 1, 29.999), ("X", "1h", 2, 30.0), ("X", "1h", 3, None),
                                ("X", "1h", 4, float("nan"))], "symbol string, interval string, open_time long, rsi double")
    assert [r["open_time"] for r in S.oversold(df).collect()] == [1]


def test_closed_boundary(spark):
    df = spark.createDataFrame([("X", "1h", T0)], "symbol string, interval string, open_time long")
    assert S.closed(df, T0 + HOUR).count() == 1
    assert S.closed(df, T0 + HOUR - 1).count() == 0


def test_unknown_timeframe_raises(spark):
    df = spark.createDataFrame([("X", "2h", T0)], "symbol string, interval string, open_time long")
    with pytest.raises(Exception, match="unknown timeframe"):
        S.closed(df, T0).collect()


def test_scalar_functions(spark):
    df = spark.createDataFrame([(1704067200.0, 1704067200000, 12.125, 2.675, 22.9004)],
                               "s double, ms long, a double, b double, c double")
    r = df.select(epoch_millis("s").alias("e1"), epoch_millis(F.col("ms").cast("double")).alias("e2"),
                  local_minute_text("ms").alias("lt"), local_minute_text(F.lit(1656633600000)).alias("lt2"),
                  fixed2("a").alias("fa"), fixed2("b").alias("fb"), fixed2("c").alias("fc"),
                  round_exact(F.lit(9.27125), 4).alias("r4")).first()
    assert r["e1"] == r["e2"] == 1704067200000
    assert (r["lt"], r["lt2"]) == ("2023-12-31 18:00", "2022-06-30 19:00")
    assert (r["fa"], r["fb"], r["fc"]) == (f"{12.125:.2f}", f"{2.675:.2f}", f"{22.9004:.2f}")
    assert r["r4"] == round(9.27125, 4)


def test_off_hours_truth_table(spark):
    # Wall times in Mexico City (UTC-6 in 2024): Monday 01:59, 02:00, 17:59, 18:00, Saturday 12:00.
    stamps = ["2024-01-08 07:59:00", "2024-01-08 08:00:00", "2024-01-08 23:59:00", "2024-01-09 00:00:00",
              "2024-01-06 18:00:00"]
    df = spark.createDataFrame([(s,) for s in stamps], "s string").select(F.to_timestamp("s").alias("ts"))
    assert [r[0] for r in df.select(off_hours("ts")).collect()] == [True, False, False, True, True]


def test_two_poll_replay(spark):
    """BTC/USDT hourly; each poll fetches the newest 30 candles one minute after the newest opens."""
    def close(i):
        return float(200 - i + 2 * (i % 3))

    def bars(first, last):
        return [[float(T0 + i * HOUR), close(i), close(i) + 1, close(i) - 1, close(i), 1.0]
                for i in range(first, last + 1)]

    polls = [(T0 + 29 * HOUR + 60_000, bars(0, 29)), (T0 + 30 * HOUR + 60_000, bars(1, 30))]
    watch = spark.createDataFrame([("BTC/USDT", "crypto", None)], WATCHLIST)
    empty_log = spark.createDataFrame([], CANDLE_LOG)
    root = tempfile.mkdtemp(prefix="wickline-two-poll-")
    store = P.CandleStore(spark, f"{root}/candles")
    alerts_store = A.AlertStore(spark, f"{root}/alerts")
    landed_ledger = spark.createDataFrame([], ALERT_LOG)
    sent = []
    for fetched_at, b in polls:
        responses = spark.createDataFrame([("BTC/USDT", "1h", fetched_at, b, None)], BAR_RESPONSES)
        table = P.run_ingest(spark, watch, responses, empty_log, store, fetched_at) \
            .filter(F.col("interval") == "1h")
        sent.append(A.run_rsi_alerts(spark, table, landed_ledger, alerts_store, fetched_at).collect())
    assert table.count() == 16 and table.select("symbol").distinct().first()[0] == "BTC"
    rsi = {r["open_time"]: r["rsi"] for r in table.collect()}
    assert math.isclose(rsi[T0 + 28 * HOUR], 20.730712, abs_tol=1e-6)
    assert math.isclose(rsi[T0 + 29 * HOUR], 22.900446, abs_tol=1e-6)
    assert math.isclose(rsi[T0 + 30 * HOUR], 19.958798, abs_tol=1e-6)
    assert sent[0] == []
    assert [(r["open_time"], r["message"]) for r in sent[1]] == \
        [(1704171600000, "⚠️ RSI BTC 1h\n2024-01-01 23:00\nRSI = 22.90")]
    box = alerts_store.outbox(polls[1][0]).collect()
    assert sorted(r["channel"] for r in box) == ["discord", "telegram"]
    assert all(json.loads(r["payload"]).get("text", json.loads(r["payload"]).get("content")) ==
               sent[1][0]["message"] for r in box)
    # A third run at the same time fetches nothing new and alerts nothing new.
    again = A.run_rsi_alerts(spark, table, landed_ledger, alerts_store, polls[1][0] + 1).collect()
    assert again == []
