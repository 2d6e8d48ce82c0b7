"""Exact quantiles by bucketed counting equal a sort of each group."""

from __future__ import annotations

import random

import numpy as np

from wickline.operators.quantiles import interpolated_quantiles


def test_quantiles_match_sorting(spark):
    rng = random.Random(7)
    # Made-up values: heavy ties, both signs, zero, tiny and huge magnitudes,
    # a single-value group and values 1e-13 apart.
    rows = [("A", rng.choice([1.0, 1.0, 1.0, 2.5, -3.0, 0.0, 1e-300, 7.25, 1e300])) for _ in range(2000)]
    rows += [("B", rng.uniform(-1e6, 1e6)) for _ in range(3000)]
    rows += [("C", 5.0)]
    rows += [("D", 1.0 + i * 1e-13) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, v double")
    qs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r["k"]: r["_q"] for r in interpolated_quantiles(df, ["k"], "v", qs).collect()}
    for k in "ABCD":
        vals = np.sort(np.array([v for kk, v in rows if kk == k]))
        for q, g in zip(qs, got[k]):
            pos = q * (len(vals) - 1)
            j = int(np.floor(pos))
            f = pos - j
            want = vals[j] if f == 0 else vals[j] + f * (vals[j + 1] - vals[j])
            assert g == want or abs(g - want) <= 1e-12 * max(1.0, abs(want)), (k, q, g, want)
