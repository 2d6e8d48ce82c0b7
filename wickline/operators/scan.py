"""Row-order scans over long series without putting a series in one task.

Indicators on candles count rows, not time: a return looks at the previous
candle, a Bollinger band at the last 20, an RSI recursion at every candle
before.  Partitioning a window by series alone would send a whole series,
however long, to one task.  Instead each series is cut into time buckets of
about ``bucket_rows`` candles and Spark partitions by (series, bucket):

1. ``trailing`` numbers rows inside each bucket and keeps a small per-bucket
   table (row count, last rows).  A window over that table, which is
   ``bucket_rows`` times smaller than the data, gives every bucket its global
   row offset and the rows just before it, which are joined back.  Each row
   then knows its position in the series and its last ``k`` rows.
2. ``ema`` evaluates first-order linear recursions y_t = a*y_(t-1) + b*x_t
   exactly.  Inside a chunk the recursion is a running sum of x_i * a^-i,
   kept in the JVM by a window; each chunk reduces to the affine map
   y_out = a^m * (y_in + b*R), and chaining those maps along a series only
   touches the per-chunk table.  Chunks are capped so that a^-i stays far
   from overflow.

Only the per-bucket tables are shuffled again; the rows stay partitioned by
(series, bucket) from the first exchange to the last join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.functions.timeframes import label_ms

DEFAULT_BUCKET_ROWS = 1024
# Largest |ln(a^-i)| allowed inside one chunk: e^300 is far below the double limit.
_EXPONENT_BUDGET = 300.0

HELPERS = ["_bucket", "_j", "_pos"]


def interval_span(bucket_rows: int | None = None, interval: str = "interval") -> Column:
    """Bucket width in ms: ``bucket_rows`` candles of the row's timeframe.

    Only the size of buckets depends on it, so unknown labels count as hours.
    """
    rows = DEFAULT_BUCKET_ROWS if bucket_rows is None else bucket_rows
    return F.greatest(F.coalesce(label_ms(interval), F.lit(3_600_000)), F.lit(1)) * F.lit(rows)


def trailing(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str] = (),
             k: int = 1, span: Column | None = None, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add series position and the trailing window of ``k`` rows.

    Adds ``_bucket``, ``_j`` (1-based row in its bucket), ``_pos`` (0-based row
    in its series, by ``order``) and, when ``k > 1``, ``_trail``: an array of
    structs of ``cols`` for the last ``k`` rows up to and including this one,
    oldest first, shorter near the start of the series.  NULL values keep
    their place.  ``order`` (numeric, it also sets the buckets) followed by
    ``tiebreak`` must be unique within a series.
    """
    keys = list(keys)
    if span is None:
        span = interval_span()
    b = df.withColumn("_bucket", F.floor(F.col(order) / span).cast("long")).where("_bucket is not null")
    wb = Window.partitionBy(*keys, "_bucket").orderBy(order, *tiebreak)
    aggs, packed = [F.count(F.lit(1)).alias("_m")], []
    if k > 1:
        # Both branches below read the same columns in the same way up to here,
        # so Spark reads and shuffles the rows once: values travel in the array.
        b = b.withColumn("_in", F.collect_list(F.struct(*cols)).over(wb.rowsBetween(-(k - 1), 0)))
        packed = [c for c in cols if c not in (*keys, order, *tiebreak)]
        b = b.drop(*packed)
        aggs.append(F.max_by("_in", F.struct(order, *tiebreak)).alias("_tail"))
    b = b.withColumn("_j", F.row_number().over(wb))
    chunks = b.groupBy(*keys, "_bucket").agg(*aggs)
    wc = Window.partitionBy(*keys).orderBy("_bucket")
    sel = [*keys, "_bucket",
           F.coalesce(F.sum("_m").over(wc.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0)).cast("long").alias("_offset")]
    if k > 1:
        flat = F.flatten(F.collect_list("_tail").over(wc.rowsBetween(-(k - 1), -1)))
        sel.append(F.slice(flat, F.greatest(F.size(flat) - (k - 1) + 1, F.lit(1)), k - 1).alias("_lead"))
    chunks = chunks.select(*sel)
    out = b.join(chunks, [*keys, "_bucket"])
    out = out.withColumn("_pos", F.col("_offset") + F.col("_j") - 1).drop("_offset")
    if k > 1:
        full = F.concat(F.col("_lead"), F.col("_in"))
        out = out.withColumns({c: F.element_at("_in", -1)[c] for c in packed})
        out = out.withColumn("_trail", F.slice(full, F.greatest(F.size(full) - k + 1, F.lit(1)), k)) \
                 .drop("_lead", "_in")
    return out


def materialise(df: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder and go on from there.

    For recursions that follow one another: without it, each would recompute
    all before it, once per branch of its plan.  A lost executor then costs a
    reread.
    """
    from wickline.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def previous(trail: str, field: str) -> Column:
    """Field of the row before this one in a ``_trail`` of k >= 2; NULL on the first row."""
    t = F.col(trail)
    return F.when(F.size(t) >= 2, F.element_at(t, -2)[field])


def chunk_rows(decay: float) -> int:
    """Most rows one chunk may hold so that decay^-rows stays representable."""
    if not 0.0 < decay < 1.0:
        raise ValueError("decay must lie strictly between 0 and 1")
    return max(1, int(_EXPONENT_BUDGET / -math.log(decay)))


def _stitcher(names: list[str], decay: float, gain: float):
    def stitch(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_bucket", "_sub"], kind="stable").reset_index(drop=True)
        factor = np.power(decay, pdf["_m"].to_numpy(dtype="float64"))
        out = pdf.drop(columns=["_m"] + [f"_R_{n}" for n in names])
        for n in names:
            r = pdf[f"_R_{n}"].to_numpy(dtype="float64")
            y = np.empty(len(pdf), dtype="float64")
            cur = 0.0
            for i in range(len(pdf)):
                y[i] = cur
                cur = factor[i] * (cur + gain * r[i])
            out[f"_y_{n}"] = y
        return out
    return stitch


def ema(df: DataFrame, keys: Sequence[str], order: str, channels: dict[str, Column],
        decay: float, gain: float, keep: Sequence[str] = ()) -> DataFrame:
    """Exact recursions y_t = decay * y_(t-1) + gain * x_t along each series.

    ``df`` must come from ``trailing`` (it needs ``_bucket`` and ``_j``).  Each
    entry of ``channels`` names an output column and the Column giving x_t; a
    NULL x counts as 0.  Every series starts from y = 0 before its first row.
    Returns ``keys``, ``order``, the scan's own columns, those named in ``keep``
    and the channels; nothing else is written in between.
    """
    keys = list(keys)
    cap = chunk_rows(decay)
    names = list(channels)
    d = df.withColumn("_sub", F.floor((F.col("_j") - 1) / F.lit(cap)).cast("long")) \
          .withColumn("_jj", F.col("_j") - F.col("_sub") * cap)
    inv = F.pow(F.lit(decay), -F.col("_jj"))
    for n, x in channels.items():
        d = d.withColumn(f"_x_{n}", F.coalesce(x.cast("double"), F.lit(0.0)) * inv)
    w = Window.partitionBy(*keys, "_bucket", "_sub").orderBy(order) \
              .rowsBetween(Window.unboundedPreceding, 0)
    for n in names:
        d = d.withColumn(f"_R_{n}", F.sum(f"_x_{n}").over(w))
    # The running sums feed the chunk table and the join back; materialise
    # them so neither branch replays the scans (and earlier recursions) above.
    d = materialise(d.select(*keys, order, *HELPERS, "_sub", "_jj", *keep, *[f"_R_{n}" for n in names]))
    chunks = d.groupBy(*keys, "_bucket", "_sub").agg(
        F.max("_jj").alias("_m"), *[F.max_by(f"_R_{n}", "_jj").alias(f"_R_{n}") for n in names])
    key_fields = [f for f in chunks.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("_bucket", T.LongType()),
                                        T.StructField("_sub", T.LongType())]
                          + [T.StructField(f"_y_{n}", T.DoubleType()) for n in names])
    carries = chunks.groupBy(*keys).applyInPandas(_stitcher(names, decay, gain), schema)
    out = d.join(carries, [*keys, "_bucket", "_sub"])
    scale = F.pow(F.lit(decay), F.col("_jj"))
    for n in names:
        out = out.withColumn(n, scale * (F.col(f"_y_{n}") + F.lit(gain) * F.col(f"_R_{n}")))
    return out.drop("_sub", "_jj", *[f"_R_{n}" for n in names], *[f"_y_{n}" for n in names])


_RUNNING = {"max": (F.max, F.greatest), "min": (F.min, F.least)}


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str,
            how: str = "max", reverse: bool = False, out: str = "_running", span: Column | None = None) -> DataFrame:
    """Running max or min of ``value`` along ``order``, current row included.

    ``bucket`` must not decrease along ``order``.  Rows are windowed per
    (keys, bucket); a per-bucket table carries the running value across
    buckets, so no key's rows meet in one task.  ``span``, an expression on
    ``_bucket`` that doesn't decrease either, groups buckets; the bucket table
    is then windowed per span, and only a row for each span meets in one task.
    ``reverse`` runs from the end (a suffix aggregate).  NULL values are ignored.
    """
    keys = list(keys)
    agg, combine = _RUNNING[how]
    ordering = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    b = df.withColumn("_bucket", bucket)
    wb = Window.partitionBy(*keys, "_bucket").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_in", agg(value).over(wb))
    chunks = b.groupBy(*keys, "_bucket").agg(agg(value).alias("_tot"))

    def before(table: DataFrame, part: Sequence[str], by: str, name: str) -> DataFrame:
        """``_tot`` of all rows ahead of each row."""
        w = Window.partitionBy(*part).orderBy(F.col(by).desc() if reverse else F.col(by).asc()) \
                  .rowsBetween(Window.unboundedPreceding, -1)
        return table.withColumn(name, agg("_tot").over(w)).drop("_tot")

    if span is None:
        chunks = before(chunks, keys, "_bucket", "_carry")
    else:
        chunks = chunks.withColumn("_span", span)
        spans = before(chunks.groupBy(*keys, "_span").agg(agg("_tot").alias("_tot")), keys, "_span", "_far")
        chunks = before(chunks, [*keys, "_span"], "_bucket", "_near").join(spans, [*keys, "_span"]) \
            .select(*keys, "_bucket", combine("_near", "_far").alias("_carry"))
    joined = b.join(chunks, [*keys, "_bucket"])
    return joined.withColumn(out, combine(F.col("_carry"), F.col("_in"))).drop("_in", "_carry", "_bucket")
