"""Jobs whose result has no SQL statement, checked against row-by-row Python."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from tests import brute
from wickline.jobs import alerts, indicators, streams


def _pdf(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _stored(tables_dir: str) -> pd.DataFrame:
    log = _pdf(tables_dir, "candle_log").sort_values("ingest_seq")
    return log.drop_duplicates(["symbol", "interval", "open_time"], keep="last")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_adx_matches_row_by_row(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = indicators.adx(spark, tables_dir).toPandas().set_index(["symbol", "interval", "open_time"])
    stored = _stored(tables_dir)
    ok = ~(stored[["high", "low", "close"]].isna().any(axis=1))
    expected = {}
    for (sym, itv), g in stored[ok].sort_values("open_time").groupby(["symbol", "interval"]):
        vals = brute.adx(list(zip(g["high"], g["low"], g["close"])))
        for t, v in zip(g["open_time"], vals):
            expected[(sym, itv, t)] = v
    assert len(got) == len(expected)
    for key, (a, p, m) in expected.items():
        row = got.loc[key]
        assert math.isclose(row["adx"], a, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(row["plus_di"], p, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(row["minus_di"], m, rel_tol=1e-9, abs_tol=1e-9)


def _replay(tables_dir: str, threshold: float = 30.0) -> dict:
    resp = _pdf(tables_dir, "bar_responses").drop_duplicates(["symbol", "interval", "fetched_at"])
    resp = resp.sort_values(["fetched_at", "symbol", "interval"])
    ledger = _pdf(tables_dir, "alert_log")
    sent = set(map(tuple, ledger[ledger.alert_type == "RSI_UNDER_30"][["symbol", "interval", "open_time"]]
                   .itertuples(index=False, name=None)))
    table: dict = {}
    out = {}
    for r in resp.itertuples(index=False):
        bars = None if r.bars is None else [None if b is None else list(b) for b in r.bars]
        if brute.usable(r.error, bars):
            base = r.symbol.split("/")[0]
            series = table.setdefault((base, r.interval), {})
            for row in brute.response_rows(bars):
                series[row[0]] = row[6]
        for (base, itv), series in table.items():
            if len(series) < 2:
                continue
            t = sorted(series)[-2]
            rsi = series[t]
            key = (base, itv, t)
            if r.fetched_at >= t + brute.DURATION_MS[itv] and rsi is not None and rsi < threshold \
                    and key not in sent:
                sent.add(key)
                out[key] = (rsi, r.fetched_at)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_poll_replay_matches_sequential_replay(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = alerts.poll_replay(spark, tables_dir).toPandas()
    want = _replay(tables_dir)
    assert len(got) == len(want) and len(want) > 0
    for r in got.itertuples(index=False):
        rsi, at = want[(r.symbol, r.interval, r.open_time)]
        assert r.alerted_at == at
        assert math.isclose(r.rsi, rsi, rel_tol=1e-9)


def test_stream_ingest_matches_fold_of_responses(spark, sf001):
    got = streams.stream_ingest(spark, sf001).toPandas().set_index(["symbol", "interval", "open_time"])
    resp = _pdf(sf001, "bar_responses").drop_duplicates(["symbol", "interval", "fetched_at"])
    best: dict = {}
    for r in resp.itertuples(index=False):
        bars = None if r.bars is None else [None if b is None else list(b) for b in r.bars]
        if not brute.usable(r.error, bars):
            continue
        base = r.symbol.split("/")[0]
        for row in brute.response_rows(bars):
            key = (base, r.interval, row[0])
            rank = (r.fetched_at, r.symbol)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, row)
    assert len(got) == len(best)
    for key, (_, row) in best.items():
        g = got.loc[key]
        assert math.isclose(g["close"], row[4]) and math.isclose(g["rsi"], row[6], rel_tol=1e-9)
