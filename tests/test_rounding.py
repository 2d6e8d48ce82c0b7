"""Exact decimal rounding agrees with Python's formatting on many doubles."""

from __future__ import annotations

import random


from wickline.functions.numeric import round_exact
from wickline.functions.text import fixed2


def test_rounding_matches_python(spark):
    rng = random.Random(5)
    values = [rng.uniform(0, 100) for _ in range(5000)]
    values += [k / 200 for k in range(0, 20001)]             # exact and near two-decimal ties
    values += [k / 20000 + 1e-13 * rng.choice([-1, 0, 1]) for k in range(0, 4000)]
    values += [-v for v in values[:500]] + [0.0, -0.0, 1e-9, 99.995, 2.675, 12.125, 0.125,
                                    float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", fixed2("x").alias("f2"), round_exact("x", 4).alias("r4")).collect()
    bad2 = [(r["x"], r["f2"]) for r in rows if r["f2"] != f"{r['x']:.2f}"]
    bad4 = [(r["x"], r["r4"]) for r in rows if r["r4"] != round(r["x"], 4)]
    nan = spark.createDataFrame([(float("nan"),)], "x double").select(fixed2("x")).first()[0]
    assert nan == f"{float('nan'):.2f}"
    assert not bad2, bad2[:5]
    assert not bad4, bad4[:5]
