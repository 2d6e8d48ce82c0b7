"""Streams equal their batch counterparts across several micro-batches,
and a restart from the checkpoint changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.frames import assert_same_rows
from wickline.operators.indicators import rsi_lookback
from wickline.operators.stored import latest_revisions
from wickline.plans import alerts as A
from wickline.schemas import TRADES
from wickline.sources.tables import read_table
from wickline.streaming import candles as SC
from wickline.streaming import trades as ST


def _split(tables_dir: str, name: str, parts: int) -> str:
    """Copy one landed table into ``parts`` files of a fresh folder, in row order."""
    folder = tempfile.mkdtemp(prefix=f"wickline-{name}-")
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


@pytest.fixture(scope="module")
def trades_dir(sf0001):
    return _split(sf0001, "trades", 4)


def test_dedup_stream_passes_each_trade_once(spark, sf0001, trades_dir):
    root = tempfile.mkdtemp(prefix="wickline-dedup-")
    got = ST.run_dedup(spark, trades_dir, f"{root}/out", f"{root}/ck", max_files=1)
    want = read_table(spark, sf0001, "trades").dropDuplicates(["symbol", "tick_id"])
    assert_same_rows(got.toPandas(), want.toPandas())
    again = ST.run_dedup(spark, trades_dir, f"{root}/out", f"{root}/ck", max_files=1)
    assert_same_rows(again.toPandas(), got.toPandas())


def _trade(tick_id: int, hours: float, price: float | None = 1.0):
    return ("A/USDT", dt.datetime(2026, 3, 1) + dt.timedelta(hours=hours), tick_id, price, 2.0)


def _land(spark, folder: str, *rows) -> None:
    """Add one file with made-up trades to a folder."""
    pdf = spark.createDataFrame(list(rows), TRADES).toArrow()
    pq.write_table(pdf, os.path.join(folder, f"part-{len(os.listdir(folder)):03d}.parquet"))


def test_dedup_stream_keeps_very_late_trades_once(spark):
    src, root = tempfile.mkdtemp(prefix="wickline-late-"), tempfile.mkdtemp(prefix="wickline-late-out-")
    run = lambda: sorted(r["tick_id"] for r in ST.run_dedup(spark, src, f"{root}/out", f"{root}/ck", max_files=1).collect())
    _land(spark, src, _trade(1, 240))
    _land(spark, src, _trade(2, 250), _trade(1, 240))
    _land(spark, src, _trade(3, 24), _trade(3, 24))  # nine days late, and twice
    assert run() == [1, 2, 3]
    _land(spark, src, _trade(3, 24), _trade(4, 0))
    assert run() == [1, 2, 3, 4]
    assert run() == [1, 2, 3, 4]


def test_rsi_stream_equals_poll_window_rsi(spark, sf0001):
    src = _split(sf0001, "candle_log", 3)
    root = tempfile.mkdtemp(prefix="wickline-rsi-")
    got = SC.run_rsi_stream(spark, src, root, max_files=1, block_rows=5)  # windows reach over many blocks
    want = rsi_lookback(latest_revisions(read_table(spark, sf0001, "candle_log")))
    assert_same_rows(got.select("symbol", "interval", "open_time", "rsi").toPandas(), want.toPandas())
    again = SC.run_rsi_stream(spark, src, root, max_files=1)
    assert again.count() == got.count()


def test_alert_stream_alerts_each_candle_once(spark, sf0001):
    src = _split(sf0001, "candle_log", 3)
    root = tempfile.mkdtemp(prefix="wickline-alerts-")
    ledger = read_table(spark, sf0001, "alert_log")
    got = SC.run_alert_stream(spark, src, root, ledger, as_of=1774828800000, max_files=1)
    keys = got.select("symbol", "interval", "open_time")
    assert keys.count() == keys.distinct().count()
    final = A.rsi_alerts(latest_revisions(read_table(spark, sf0001, "candle_log")), ledger, 1774828800000)
    # Every alert of the final table was raised by some batch.
    assert final.join(keys, ["symbol", "interval", "open_time"], "left_anti").count() == 0
    again = SC.run_alert_stream(spark, src, root, ledger, as_of=1774828800000, max_files=1)
    assert again.count() == got.count()


def test_landed_glob_matches_only_its_table(spark, sf0001):
    from wickline.streaming.common import landed_glob
    path = landed_glob(sf0001, "trades")
    assert spark.read.schema(TRADES).parquet(path).count() == read_table(spark, sf0001, "trades").count()


def _shuffled_split(tables_dir: str, name: str, parts: int, seed: int) -> str:
    """Copy one landed table into ``parts`` files with its rows in a shuffled order."""
    import numpy as np
    folder = tempfile.mkdtemp(prefix=f"wickline-{name}-mixed-")
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    table = table.take(np.random.default_rng(seed).permutation(table.num_rows))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_ingest_stream_is_order_free(spark, sf0001):
    src = _shuffled_split(sf0001, "bar_responses", 4, seed=3)
    root = tempfile.mkdtemp(prefix="wickline-ingest-mixed-")
    got = SC.run_ingest_stream(spark, src, root, max_files=1)
    ordered = SC.run_ingest_stream(spark, _split(sf0001, "bar_responses", 1),
                                   tempfile.mkdtemp(prefix="wickline-ingest-one-"))
    assert_same_rows(got.toPandas(), ordered.toPandas())
    again = SC.run_ingest_stream(spark, src, root, max_files=1)
    assert_same_rows(again.toPandas(), got.toPandas())


def test_rsi_stream_is_order_free(spark, sf0001):
    src = _shuffled_split(sf0001, "candle_log", 5, seed=11)
    root = tempfile.mkdtemp(prefix="wickline-rsi-mixed-")
    got = SC.run_rsi_stream(spark, src, root, max_files=1, block_rows=5)  # windows reach over many blocks
    want = rsi_lookback(latest_revisions(read_table(spark, sf0001, "candle_log")))
    assert_same_rows(got.select("symbol", "interval", "open_time", "rsi").toPandas(), want.toPandas())
