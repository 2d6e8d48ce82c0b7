"""The poll run and late-trade revisions against row-by-row Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from zoneinfo import ZoneInfo

import pandas as pd
import pyarrow.parquet as pq

from tests import brute
from wickline.jobs import ingest, sources

AS_OF = 1774828800000
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
POLLED = ["1h", "1d", "4h", "15m", "5m", "3m", "1w"]


def _local(ms: int) -> str:
    t = dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).astimezone(ZoneInfo("America/Mexico_City"))
    return t.strftime("%Y-%m-%d %H:%M")


def test_ingest_cycle_matches_row_by_row(spark, sf001):
    log = pd.read_parquet(os.path.join(sf001, "candle_log.parquet")).sort_values("ingest_seq")
    stored = log.drop_duplicates(["symbol", "interval", "open_time"], keep="last")
    table = {(r.symbol, r.interval, r.open_time): (r.open, r.high, r.low, r.close, r.volume, r.rsi, r.local_time)
             for r in stored.itertuples(index=False)}
    latest = stored.groupby(["symbol", "interval"]).open_time.max().to_dict()
    watch = pd.read_parquet(os.path.join(sf001, "watchlist.parquet"))
    classes: dict = {}
    for r in watch.itertuples(index=False):
        sym = (r.symbol or "").strip().upper()
        if not sym:
            continue
        cls = None if r.asset_class is None else r.asset_class.strip().lower()
        if cls is not None and (classes.get(sym) is None or cls < classes[sym]):
            classes[sym] = cls
        classes.setdefault(sym, cls)
    resp = pd.read_parquet(os.path.join(sf001, "bar_responses.parquet"))
    resp = resp[resp.fetched_at <= AS_OF].drop_duplicates(["symbol", "interval", "fetched_at"])
    newest = resp.sort_values("fetched_at").groupby(["symbol", "interval"]).tail(1)
    newest = {(r.symbol, r.interval): r for r in newest.itertuples(index=False)}
    writes: dict = {}
    for pair, cls in classes.items():
        if cls != "crypto":
            continue
        base = pair.split("/")[0]
        for itv in POLLED:
            last = latest.get((base, itv), 0)
            if not (last == 0 or AS_OF - last >= brute.DURATION_MS[itv]):
                continue
            r = newest.get((pair, itv))
            if r is None:
                continue
            bars = None if r.bars is None else [None if b is None else list(b) for b in r.bars]
            if not brute.usable(r.error, bars):
                continue
            for row in brute.response_rows(bars):
                key = (base, itv, row[0])
                rank = (r.fetched_at, pair)
                if key not in writes or rank > writes[key][0]:
                    writes[key] = (rank, (*row[1:6], row[6], _local(row[0])))
    for key, (_, values) in writes.items():
        table[key] = values
    got = ingest.ingest_cycle(spark, sf001).toPandas()
    assert len(got) == len(table)
    for r in got.itertuples(index=False):
        want = table[(r.symbol, r.interval, r.open_time)]
        have = (r.open, r.high, r.low, r.close, r.volume, r.rsi, r.local_time)
        for a, b in zip(have, want):
            if isinstance(b, float) and not math.isnan(b):
                assert math.isclose(a, b, rel_tol=1e-9), (r, want)
            elif b is None or (isinstance(b, float) and math.isnan(b)):
                assert a is None or (isinstance(a, float) and math.isnan(a))
            else:
                assert a == b


def test_late_trade_revisions_match_arrival_replay(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "trades.parquet")).to_pylist()
    newest = None
    first: dict = {}
    for r in rows:
        ms = (r["ts"] - EPOCH) // dt.timedelta(milliseconds=1)
        newest = ms if newest is None else max(newest, ms)
        key = (r["symbol"], r["tick_id"])
        if key not in first:
            first[key] = (r, ms, newest)
    candles: dict = {}
    for (sym, _), (r, ms, seen) in first.items():
        p = r["price"]
        if p is None or math.isnan(p) or p <= 0:
            continue
        start = ms - ms % 60_000
        late = start + 60_000 <= seen
        c = candles.setdefault((sym, "1m", start), {"late": 0, "on": 0, "all": 0})
        c["all"] += 1
        c["late" if late else "on"] += 1
    want = {k: v for k, v in candles.items() if v["late"] > 0}
    got = sources.late_trade_revisions(spark, sf001).toPandas()
    assert len(got) == len(want) and len(want) > 0
    for r in got.itertuples(index=False):
        w = want[(r.symbol, r.interval, r.open_time)]
        assert (r.late_trades, r.emitted_trades, r.trades) == (w["late"], w["on"], w["all"])
