"""Properties of the series scans on generated series: results match a
sequential reading, RSI stays in [0, 100], and series do not affect each other."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import brute
from wickline.operators import indicators as I
from wickline.operators import scan

HOUR = 3_600_000
T0 = 1704067200000

# Made-up series: small integer steps (so flat runs and ties happen), with gaps in time.
steps = st.lists(st.integers(min_value=-3, max_value=3), min_size=1, max_size=60)
gaps = st.lists(st.integers(min_value=1, max_value=3), min_size=60, max_size=60)


def _rows(symbol, moves, skips):
    price, t, out = 100.0, T0, []
    for m, g in zip(moves, skips):
        price += m
        t += g * HOUR
        out.append((symbol, "1h", t, price))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=steps, b=steps, ga=gaps, gb=gaps)
def test_rsi_scans_match_sequential(spark, monkeypatch, a, b, ga, gb):
    monkeypatch.setattr(scan, "DEFAULT_BUCKET_ROWS", 4)
    rows = _rows("A", a, ga) + _rows("B", b, gb)
    df = spark.createDataFrame(rows, "symbol string, interval string, open_time long, close double")
    full = {(r["symbol"], r["open_time"]): r["rsi"] for r in I.rsi_full(df).collect()}
    window = {(r["symbol"], r["open_time"]): r["rsi"] for r in I.rsi_lookback(df, 14, 28).collect()}
    only_a = {(r["symbol"], r["open_time"]): r["rsi"]
              for r in I.rsi_full(df.filter("symbol = 'A'")).collect()}
    for sym in "AB":
        series = [r for r in rows if r[0] == sym]
        closes = [r[3] for r in series]
        for i, r in enumerate(series):
            want_full = brute.seeded_rsi(closes[: i + 1])
            want_window = brute.seeded_rsi(closes[max(0, i - 27): i + 1])
            got_full = full.get((sym, r[2]))
            got_window = window.get((sym, r[2]))
            for got, want in ((got_full, want_full), (got_window, want_window)):
                if want is None:
                    assert got is None
                else:
                    assert got is not None and 0.0 <= got <= 100.0
                    assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    assert only_a == {k: v for k, v in full.items() if k[0] == "A"}
