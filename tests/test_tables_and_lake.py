"""Written tables: the lake round trip, reruns that replace instead of
duplicating, and the alert ledger and outbox batches."""

from __future__ import annotations

import glob
import json
import os
import tempfile
from pyspark.sql import types as T

from tests.frames import assert_same_rows
from wickline.jobs import alerts, indicators, ingest, sources
from wickline.sources.tables import read_table


def test_alert_run_is_idempotent(spark, sf0001):
    first = alerts.rsi_alerts(spark, sf0001).toPandas()
    second = alerts.rsi_alerts(spark, sf0001).toPandas()
    assert_same_rows(second, first)
    box = alerts.alert_outbox(spark, sf0001).toPandas()
    assert len(box) == 2 * len(first)
    for r in box.itertuples(index=False):
        body = json.loads(r.payload)
        assert set(body) == ({"text", "parse_mode"} if r.channel == "telegram" else {"content", "username"})
        assert "token" not in r.payload.lower()
    ledger = alerts.alert_ledger(spark, sf0001)
    assert ledger.count() == ledger.distinct().count()


def test_ingest_rerun_changes_nothing(spark, sf0001):
    a = ingest.ingest_cycle(spark, sf0001).toPandas()
    b = ingest.ingest_cycle(spark, sf0001).toPandas()
    assert_same_rows(b, a)
    keys = a[["symbol", "interval", "open_time"]]
    assert not keys.duplicated().any()


def test_indicator_panel_equals_single_indicators(spark, sf001):
    panel = indicators.indicator_panel(spark, sf001)
    parts = {
        "returns": indicators.log_returns(spark, sf001).select("symbol", "interval", "open_time", "returns"),
        "rsi": indicators.rsi(spark, sf001),
        "rsi_lib": indicators.rsi_zero_seeded(spark, sf001).withColumnRenamed("rsi", "rsi_lib"),
        "adx": indicators.adx(spark, sf001),
        "bb": indicators.bollinger_bands(spark, sf001).drop("close"),
        "min": indicators.local_minimum(spark, sf001).drop("close"),
    }
    want = indicators.log_returns(spark, sf001).select("symbol", "interval", "open_time", "close")
    for df in parts.values():
        want = want.join(df, ["symbol", "interval", "open_time"], "left")
    assert_same_rows(panel.toPandas(), want.select(*panel.columns).toPandas())


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = sources.approx_price_quantiles(spark, sf001).toPandas().set_index("symbol")
    trades = read_table(spark, sf001, "trades").toPandas()
    valid = trades[trades.price.notna() & (trades.price > 0)].drop_duplicates(["symbol", "tick_id"])
    for sym, g in valid.groupby("symbol"):
        values = sorted(g.price)
        n = len(values)
        assert got.loc[sym, "n"] == n
        for q, col in [(0.01, "p01"), (0.5, "p50"), (0.99, "p99")]:
            v = got.loc[sym, col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.001 * n + 1


def test_quarantine_tables_are_written(spark, sf0001):
    from wickline.session import state_dir
    sources.trade_validation(spark, sf0001)
    sources.response_validation(spark, sf0001)
    root = state_dir(spark, "quarantine", sf0001)
    rejected = spark.read.parquet(f"{root}/trades")
    assert set(r["reason"] for r in rejected.select("reason").distinct().collect()) <= \
        {"null_ts", "null_price", "nan_price", "bad_price"}
    assert spark.read.parquet(f"{root}/responses").count() > 0


def test_ingest_can_key_by_pair(spark, sf0001):
    from wickline.plans import ingest as P
    from wickline.schemas import CANDLE_LOG
    root = tempfile.mkdtemp(prefix="wickline-pairs-")
    table = P.run_ingest(spark, read_table(spark, sf0001, "watchlist"), read_table(spark, sf0001, "bar_responses"),
                         spark.createDataFrame([], CANDLE_LOG), P.CandleStore(spark, root), 1774828800000,
                         key_by_pair=True)
    symbols = {r["symbol"] for r in table.select("symbol").distinct().collect()}
    assert symbols and all("/" in s for s in symbols)
