"""Exact quantiles per group without gathering a group in one task.

Spark's exact ``percentile`` merges, per group, a map of every distinct value
in one task.  Here order statistics are found by counting instead:

1. values are counted in coarse buckets that preserve order (64 per binary
   octave, sign-aware).  A group has at most a few thousand such buckets, so
   cumulative counts over them are cheap, and they tell which bucket holds
   each wanted rank;
2. only the rows of those buckets are counted again in finer buckets (2^20,
   then 2^40 per octave), which narrows each wanted rank to a tiny range;
3. a bucket whose minimum equals its maximum answers directly; the rest are
   ranked exactly, and they hold only values within about 1e-12 of each
   other.

Counting is a partially aggregated ``groupBy``, so a group holding a third of
all rows costs no more memory per task than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = (64, 1 << 20, 1 << 40)


def _bucket(v: Column, per_octave: int) -> Column:
    """Non-decreasing integer key of a double: sign region, then log2 scale."""
    scaled = F.floor(F.log2(F.abs(v)) * float(per_octave))
    offset = F.lit(1 << 50)
    pos = offset + scaled
    return (F.when(v == float("inf"), F.lit(1 << 62))
            .when(v == float("-inf"), F.lit(-(1 << 62)))
            .when(v > 0, pos).when(v < 0, -pos).otherwise(F.lit(0))).cast("long")


def order_statistics(values: DataFrame, keys: Sequence[str], value: str, targets: DataFrame) -> DataFrame:
    """Value of rank ``r`` (0-based, ascending) of every target row.

    ``values`` holds (keys..., value) without NULL or NaN; ``targets`` holds
    (keys..., tid, r) with 0 <= r < count of the group.  Returns
    (keys..., tid, value).
    """
    from wickline.operators.scan import materialise
    keys = list(keys)
    levels: list[str] = []
    pending = targets.select(*keys, "tid", "r")
    resolved = []
    # Every level reads the values again; materialise them once so the
    # upstream plan is not replayed per level.
    base = materialise(values.select(*keys, F.col(value).alias("_v")))
    rows = base
    for i, per_octave in enumerate(LEVELS):
        col = f"_b{i}"
        if levels:
            rows = base
            for j, lv in enumerate(levels):
                rows = rows.withColumn(lv, _bucket(F.col("_v"), LEVELS[j]))
            rows = rows.join(pending.select(*keys, *levels).distinct(), [*keys, *levels], "left_semi")
        rows = rows.withColumn(col, _bucket(F.col("_v"), per_octave))
        hist = rows.groupBy(*keys, *levels, col).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"),
                                                     F.max("_v").alias("_hi"))
        w = Window.partitionBy(*keys, *levels).orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
        hit = pending.join(hist, [*keys, *levels]) \
            .filter((F.col("r") >= F.col("_before")) & (F.col("r") < F.col("_before") + F.col("_n"))) \
            .withColumn("r", F.col("r") - F.col("_before"))
        # At most two rows per quantile and group: materialise to keep each
        # level's plan from embedding all earlier levels.
        hit = materialise(hit)
        resolved.append(hit.filter(F.col("_lo") == F.col("_hi")).select(*keys, "tid", F.col("_lo").alias("value")))
        pending = hit.filter(F.col("_lo") != F.col("_hi")).select(*keys, *levels, col, "tid", "r")
        levels.append(col)
    rows = base
    for j, lv in enumerate(levels):
        rows = rows.withColumn(lv, _bucket(F.col("_v"), LEVELS[j]))
    rows = rows.join(pending.select(*keys, *levels).distinct(), [*keys, *levels], "left_semi")
    ranked = rows.withColumn("_rank", F.row_number().over(
        Window.partitionBy(*keys, *levels).orderBy("_v")) - 1)
    exact = pending.join(ranked, [*keys, *levels]).filter(F.col("_rank") == F.col("r")) \
        .select(*keys, "tid", F.col("_v").alias("value"))
    out = exact
    for part in resolved:
        out = out.unionByName(part)
    return out


def interpolated_quantiles(values: DataFrame, keys: Sequence[str], value: str,
                           quantiles: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles per group: v_j + f (v_(j+1) - v_j), j + f = q (m - 1).

    Returns (keys..., _q) with ``_q`` an array in the order of ``quantiles``;
    groups absent from ``values`` do not appear.
    """
    keys = list(keys)
    counts = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    qs = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q")) for i, q in enumerate(quantiles)])
    per_q = counts.select(*keys, "_m", F.explode(qs).alias("_x")) \
        .select(*keys, "_m", F.col("_x.qi").alias("qi"), (F.col("_x.q") * (F.col("_m") - 1)).alias("_pos"))
    per_q = per_q.withColumn("_j", F.floor("_pos").cast("long")) \
                 .withColumn("_f", F.col("_pos") - F.col("_j"))
    targets = per_q.select(*keys, "qi", "_m", "_j", "_f", F.explode(F.array(F.lit(0), F.lit(1))).alias("_side")) \
        .withColumn("r", F.least(F.col("_j") + F.col("_side"), F.col("_m") - 1)) \
        .withColumn("tid", F.col("qi") * 2 + F.col("_side"))
    stats = order_statistics(values, keys, value, targets.select(*keys, "tid", "r"))
    lo = stats.filter(F.col("tid") % 2 == 0).select(*keys, (F.col("tid") / 2).cast("int").alias("qi"),
                                                    F.col("value").alias("_lo"))
    hi = stats.filter(F.col("tid") % 2 == 1).select(*keys, ((F.col("tid") - 1) / 2).cast("int").alias("qi"),
                                                    F.col("value").alias("_hi"))
    both = per_q.join(lo, [*keys, "qi"]).join(hi, [*keys, "qi"])
    val = F.when(F.col("_f") == 0, F.col("_lo")).otherwise(F.col("_lo") + F.col("_f") * (F.col("_hi") - F.col("_lo")))
    return both.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("qi", val.alias("v")))).alias("_s")) \
               .select(*keys, F.transform("_s", lambda s: s["v"]).alias("_q"))
