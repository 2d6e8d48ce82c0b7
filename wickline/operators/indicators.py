"""Technical indicators for every series at once.

Windows count rows, not time: gaps in a series are not filled.  Bounded
windows (returns, Bollinger bands, rolling minima, RSI over the newest k
closes) fold the trailing array from ``scan.trailing`` with higher-order
functions inside the JVM.  Unbounded recursions (full-history RSI, Wilder
averages, ADX) run through ``scan.ema``, which is exact and splits long
series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numeric import is_missing, round_exact, safe_log_ratio
from wickline.operators.scan import ema, interval_span, materialise, previous, trailing

SERIES = ["symbol", "interval"]


def _values(field: str = "close") -> Column:
    return F.transform(F.col("_trail"), lambda s: s[field])


def log_returns(stored: DataFrame, keys: Sequence[str] = SERIES, order: str = "open_time",
                column: str = "close", keep: Sequence[str] = ()) -> DataFrame:
    """ln(close / previous close); NULL on the first row, after a missing close
    or when the ratio is not positive.  Columns named in ``keep`` pass through."""
    keys = list(keys)
    t = trailing(stored.select(*keys, order, column, *keep), keys, order, [column], k=2)
    return t.select(*keys, order, column, *keep,
                    safe_log_ratio(F.col(column), previous("_trail", column)).alias("returns"))


def _present_closes(stored: DataFrame, keys, order, column="close") -> DataFrame:
    return stored.filter(~is_missing(column)).select(*keys, order, column)


def price_changes(closes: Column) -> Column:
    """Successive differences of an array of closes (one element shorter)."""
    diffs = F.zip_with(F.slice(closes, 2, F.size(closes)), closes, lambda x, y: x - y)
    return F.filter(diffs, lambda x: x.isNotNull())


def windowed_rsi_fold(diffs: Column, period: int) -> Column:
    """Wilder averages over one window of price changes, seeded with the first.

    G starts as the first gain of the window, then G = G(1 - 1/n) + gain/n for
    every later change; L likewise.  Returns struct(g, l, n) with n the
    number of changes.  ``diffs`` should be a column reference (see
    ``price_changes``) and the result materialised as a column before its
    fields are read, so each array is built and folded once per row.
    """
    decay = 1.0 - 1.0 / period
    first = F.try_element_at(diffs, F.lit(1))
    rest = F.slice(diffs, 2, F.greatest(F.size(diffs) - 1, F.lit(0)))
    g = F.aggregate(rest, F.greatest(first, F.lit(0.0)),
                    lambda acc, d: acc * decay + F.greatest(d, F.lit(0.0)) / period)
    lo = F.aggregate(rest, F.greatest(-first, F.lit(0.0)),
                     lambda acc, d: acc * decay + F.greatest(-d, F.lit(0.0)) / period)
    return F.struct(g.alias("g"), lo.alias("l"), F.size(diffs).alias("n"))


def rsi_from_fold(fold: Column, period: int) -> Column:
    """RSI from ``windowed_rsi_fold``: NULL below ``period`` changes or for a flat window."""
    total = fold["g"] + fold["l"]
    return F.when((fold["n"] >= period) & (total > 0), F.lit(100.0) * fold["g"] / total)


def present_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows whose column ``name`` is not NULL, evaluated once per row.

    A plain filter on a column derived from array folds would be pushed
    down through the projections, its expression copied into the join
    condition below for every candidate pair.  A generator is not crossed by
    that rewrite, so the fold runs once per row.
    """
    keep = F.filter(F.array(F.col(name)), lambda x: x.isNotNull())
    return df.select(*[c for c in df.columns if c != name], F.explode(keep).alias(name)).select(*df.columns)


def with_windowed_rsi(df: DataFrame, closes: Column, period: int, out: str = "rsi") -> DataFrame:
    """Add the RSI of the window of closes in each row, in three cheap steps."""
    return df.withColumn("_d", price_changes(closes)) \
             .withColumn("_fold", windowed_rsi_fold(F.col("_d"), period)) \
             .withColumn(out, rsi_from_fold(F.col("_fold"), period)) \
             .drop("_d", "_fold")


def prefix_rsi_array(closes: Column, period: int) -> Column:
    """RSI after every element of one array of closes, in a single fold.

    Element j gets the RSI over closes 0..j (seeded with the first change),
    NULL while fewer than ``period`` changes exist or the history is flat.
    Used where a whole short history sits in one row, such as a poll response.
    """
    decay = 1.0 - 1.0 / period
    init = F.struct(F.lit(None).cast("double").alias("g"), F.lit(None).cast("double").alias("l"),
                    F.array(F.lit(None).cast("double")).alias("out"))

    def step(acc, j):
        d = F.element_at(closes, j + 1) - F.element_at(closes, j)
        gain, loss = F.greatest(d, F.lit(0.0)), F.greatest(-d, F.lit(0.0))
        g = F.when(acc["g"].isNull(), gain).otherwise(acc["g"] * decay + gain / period)
        lo = F.when(acc["l"].isNull(), loss).otherwise(acc["l"] * decay + loss / period)
        rsi = F.when((j >= period) & (g + lo > 0), F.lit(100.0) * g / (g + lo))
        return F.struct(g.alias("g"), lo.alias("l"), F.array_append(acc["out"], rsi).alias("out"))

    steps = F.sequence(F.lit(1), F.greatest(F.size(closes) - 1, F.lit(1)))
    res = F.aggregate(F.filter(steps, lambda j: j < F.size(closes)), init, step)
    return res["out"]


def rsi_lookback(stored: DataFrame, period: int = 14, lookback: int = 28,
                 keys: Sequence[str] = SERIES, order: str = "open_time",
                 column: str = "close", keep: Sequence[str] = ()) -> DataFrame:
    """RSI of every candle over only the newest ``lookback`` closes up to it.

    This is the value a poll of ``lookback + 2`` candles computes: 28 replays
    what an alert saw, 15 what finally stays stored.  With ``keep`` given,
    every candle with a close is returned with those columns, and ``rsi`` is
    NULL where the window gives none.
    """
    keys = list(keys)
    base = stored.filter(~is_missing(column)).select(*keys, order, column,
                                                      *[c for c in keep if c not in (column, order)])
    t = trailing(base, keys, order, [column], k=lookback)
    t = with_windowed_rsi(t, _values(column), period)
    out = t.select(*keys, order, *[c for c in keep if c != order], "rsi")
    return out if keep else present_rows(out, "rsi")


def _wilder(stored: DataFrame, period: int, keys, order, column, seed_first: bool) -> DataFrame:
    t = trailing(_present_closes(stored, keys, order, column), keys, order, [column], k=2)
    d = F.col(column) - previous("_trail", column)
    gain, loss = F.greatest(d, F.lit(0.0)), F.greatest(-d, F.lit(0.0))
    pos = F.col("_pos")
    if seed_first:
        # y_1 = x_1 is y_1 = a*0 + (1/n)*(n*x_1): scale the first change by n.
        def x(v):
            return F.when(pos == 1, v * period).when(pos >= 2, v)
    else:
        def x(v):
            return F.when(pos >= 1, v)
    return ema(t, keys, order, {"avg_gain": x(gain), "avg_loss": x(loss)},
               decay=1.0 - 1.0 / period, gain=1.0 / period)


def wilder_averages(stored: DataFrame, period: int = 14, keys: Sequence[str] = SERIES,
                    order: str = "open_time", column: str = "close") -> DataFrame:
    """Wilder-smoothed average gain and loss over the whole history, seeded with the first change."""
    keys = list(keys)
    e = _wilder(stored, period, keys, order, column, seed_first=True)
    return e.filter(F.col("_pos") >= 1).select(*keys, order, "avg_gain", "avg_loss")


def rsi_full(stored: DataFrame, period: int = 14, keys: Sequence[str] = SERIES,
             order: str = "open_time", column: str = "close") -> DataFrame:
    """RSI over each series' whole history, seeded with the first change.

    Warm-up rows (fewer than ``period`` changes) and flat histories give no row.
    """
    keys = list(keys)
    e = _wilder(stored, period, keys, order, column, seed_first=True)
    total = F.col("avg_gain") + F.col("avg_loss")
    return e.filter((F.col("_pos") >= period) & (total > 0)) \
            .select(*keys, order, (F.lit(100.0) * F.col("avg_gain") / total).alias("rsi"))


def rsi_zero_seeded(stored: DataFrame, period: int = 14, keys: Sequence[str] = SERIES,
                    order: str = "open_time", column: str = "close") -> DataFrame:
    """Library-style RSI: averages start at zero, first value at row n - 1, no losses give 100."""
    keys = list(keys)
    e = _wilder(stored, period, keys, order, column, seed_first=False)
    g, lo = F.col("avg_gain"), F.col("avg_loss")
    rsi = F.when(lo == 0, F.lit(100.0)).otherwise(F.lit(100.0) * g / (g + lo))
    return e.filter(F.col("_pos") >= period - 1).select(*keys, order, rsi.alias("rsi"))


def _adx_scan(bars: DataFrame, period: int, keys: Sequence[str], order: str) -> DataFrame:
    """The recursions behind ADX and the three indicators, for complete ``bars``.

    S_n is the plain sum of the first n values and later S_t = S_(t-1)(1 - 1/n) + x_t.
    Scaling x_i by a^-(n-i) for i <= n turns the plain sum into the same
    recursion from zero.  ADX likewise starts as the mean of DX over rows
    n..2n-1 and then follows (ADX*(n-1) + DX)/n.

    ``_before`` is added to a bar's position in its series.  A bar with a
    ``_seed`` is not computed: the recursions go on from the values in it.
    """
    n = period
    a = 1.0 - 1.0 / n
    t = trailing(bars.select(*keys, order, "high", "low", "close", "_before", "_seed"), keys, order,
                 ["high", "low", "close"], k=2)
    ph, pl, pc = (previous("_trail", c) for c in ("high", "low", "close"))
    tr = F.greatest(F.col("high"), pc) - F.least(F.col("low"), pc)
    up = F.col("high") - ph
    down = pl - F.col("low")
    pdm = F.when((up > down) & (up > 0), up).otherwise(F.lit(0.0))
    mdm = F.when((down > up) & (down > 0), down).otherwise(F.lit(0.0))
    pos = F.col("_pos") + F.col("_before")
    w1 = F.when(pos > n, F.lit(1.0)).when(pos >= 1, F.pow(F.lit(a), pos - n))
    e = ema(t, keys, order, {c: F.coalesce(F.col(f"_seed.{c}"), x * w1) for c, x in
                             (("_s_tr", tr), ("_s_pdm", pdm), ("_s_mdm", mdm))},
            decay=a, gain=1.0, keep=["_before", "_seed"])
    p = F.when(F.col("_s_tr") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("_s_pdm") / F.col("_s_tr"))
    m = F.when(F.col("_s_tr") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("_s_mdm") / F.col("_s_tr"))
    e = e.withColumn("_p", F.when(pos >= n, p)).withColumn("_m", F.when(pos >= n, m))
    dx = F.when(F.col("_p") + F.col("_m") == 0, F.lit(0.0)) \
          .otherwise(F.lit(100.0) * F.abs(F.col("_p") - F.col("_m")) / (F.col("_p") + F.col("_m")))
    e = e.withColumn("_dx", F.when(pos >= n, dx))
    w2 = F.when(pos >= 2 * n, F.lit(1.0)).when(pos >= n, F.pow(F.lit(a), pos - (2 * n - 1)))
    e = ema(e, keys, order, {"_adx": F.coalesce(F.col("_seed._adx") * n, F.col("_dx") * w2)}, decay=a, gain=1.0 / n,
            keep=["_p", "_m", "_before", "_seed", "_s_tr", "_s_pdm", "_s_mdm"])
    zero = F.lit(0.0)
    return e.filter(F.col("_seed").isNull()).select(
        *keys, order, F.when(pos >= 2 * n - 1, F.col("_adx")).otherwise(zero).alias("adx"),
        F.when(pos >= n + 1, F.col("_p")).otherwise(zero).alias("plus_di"),
        F.when(pos >= n + 1, F.col("_m")).otherwise(zero).alias("minus_di"), "_s_tr", "_s_pdm", "_s_mdm", "_adx")


def _whole(bar: str = "") -> Column:
    return ~is_missing(F.col(f"{bar}high")) & ~is_missing(F.col(f"{bar}low")) & ~is_missing(F.col(f"{bar}close"))


def _none(fields: Sequence[str]) -> Column:
    return F.lit(None).cast("struct<" + ",".join(f"{c}:double" for c in fields) + ">")


TREND, AVERAGES = ["_s_tr", "_s_pdm", "_s_mdm", "_adx"], ["_g", "_l", "_gz", "_lz"]


def adx(stored: DataFrame, period: int = 14, keys: Sequence[str] = SERIES,
        order: str = "open_time") -> DataFrame:
    """Average directional index with +DI and -DI; warm-up rows are 0, not missing."""
    bars = stored.filter(_whole()).withColumns({"_before": F.lit(0), "_seed": _none(TREND)})
    return _adx_scan(bars, period, list(keys), order).select(*keys, order, "adx", "plus_di", "minus_di")


def bollinger_bands(stored: DataFrame, window: int = 20, width: float = 2.0,
                    keys: Sequence[str] = SERIES, order: str = "open_time",
                    column: str = "close") -> DataFrame:
    """Trailing mean of ``window`` closes plus or minus ``width`` population deviations."""
    keys = list(keys)
    t = trailing(_present_closes(stored, keys, order, column), keys, order, [column], k=window)
    vals = _values(column)
    full = F.size(vals) == window
    mean = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / window
    t = t.withColumn("_mean", F.when(full, mean))
    var = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + (x - F.col("_mean")) * (x - F.col("_mean"))) / window
    sd = F.sqrt(var)
    return t.select(*keys, order, column,
                    F.when(full, F.col("_mean") + width * sd).alias("bb_upper"),
                    F.when(full, F.col("_mean") - width * sd).alias("bb_lower"))


def local_minimum(stored: DataFrame, window: int = 20, keys: Sequence[str] = SERIES,
                  order: str = "open_time", column: str = "close") -> DataFrame:
    """True when the close is the lowest of the trailing ``window`` candles, itself included.

    A short frame or a missing close inside it gives false, never NULL.
    """
    keys = list(keys)
    t = trailing(stored.select(*keys, order, column), keys, order, [column], k=window)
    vals = _values(column)
    complete = (F.size(vals) == window) & ~F.exists(vals, lambda x: x.isNull() | F.isnan(x))
    flag = F.coalesce(complete & (F.col(column) == F.array_min(vals)), F.lit(False))
    return t.select(*keys, order, column, flag.alias("is_local_min"))


def quantile_labels(quantiles: Sequence[float]) -> list[str]:
    labels = [f"q{round(q * 100)}" for q in quantiles]
    if any(not 0.0 <= q <= 1.0 for q in quantiles):
        raise ValueError("quantiles must lie in [0, 1]")
    if len(set(labels)) != len(labels):
        raise ValueError(f"quantile labels collide: {labels}")
    return labels


def price_quantiles(stored: DataFrame, quantiles: Sequence[float] = (0.25, 0.5, 0.75),
                    keys: Sequence[str] = SERIES, column: str = "close") -> DataFrame:
    """Exact, linearly interpolated quantiles per series, rounded to 4 places.

    Order statistics come from bucketed counting (``operators.quantiles``),
    so no series' values are gathered in one task.  Series without a value
    keep their row, with NULLs.
    """
    from wickline.operators.quantiles import interpolated_quantiles
    keys = list(keys)
    labels = quantile_labels(quantiles)
    series = stored.select(*keys).distinct()
    values = stored.filter(~is_missing(column)).select(*keys, column)
    qs = interpolated_quantiles(values, keys, column, quantiles)
    agg = series.join(qs, keys, "left")
    return agg.select(*keys, *[round_exact(F.col("_q")[i], 4).alias(lab) for i, lab in enumerate(labels)])


PANEL_COLUMNS = ["close", "returns", "rsi", "rsi_lib", "adx", "plus_di", "minus_di", "bb_upper", "bb_lower", "is_local_min"]


def indicator_panel(stored: DataFrame, period: int = 14, bb_window: int = 20, bb_width: float = 2.0,
                    min_window: int = 20, keys: Sequence[str] = SERIES,
                    order: str = "open_time") -> DataFrame:
    """Every indicator for every stored candle, NULL where an indicator has no value."""
    # Three scans read the same candles: fold and shuffle them once.
    stored = materialise(stored.select(*keys, order, "high", "low", "close"))
    found = continued_panel(stored, None, period, bb_window, bb_width, min_window, keys, order)
    return found.select(*keys, order, *PANEL_COLUMNS)


def continued_panel(candles: DataFrame, saved: DataFrame | None = None, period: int = 14, bb_window: int = 20,
                    bb_width: float = 2.0, min_window: int = 20, keys: Sequence[str] = SERIES,
                    order: str = "open_time") -> DataFrame:
    """The panel of ``candles``, going on from where earlier ones ended.

    ``saved`` has at most one row per series, as ``panel_state`` returns it,
    for the candles before the first one here.  Three scans cover all columns: one over every
    candle (returns, rolling minimum), one over candles with a close
    (Bollinger bands and both RSI recursions share its positions and chunks),
    one over candles with a full high/low/close (ADX).  Saved candles join
    each scan as rows of their own, so windows reach back to them.

    Returns all columns of ``candles``, those in PANEL_COLUMNS and the
    recursions' values (AVERAGES, TREND).
    """
    keys = list(keys)
    key = [*keys, order]
    rows = candles.withColumn("_old", F.lit(False))
    closes = candles.filter(~is_missing("close")).select(*key, "close")
    bars = candles.filter(_whole()).select(*key, "high", "low", "close")
    if saved is None:
        closes = closes.withColumns({"_before": F.lit(0), "_seed": _none(AVERAGES)})
        bars = bars.withColumns({"_before": F.lit(0), "_seed": _none(TREND)})
    else:
        rows = rows.unionByName(saved.select(*keys, F.explode("any").alias("c")).select(
            *keys, F.col("c.at").alias(order), F.col("c.close").alias("close"), F.lit(True).alias("_old")), allowMissingColumns=True)
        # Positions count from the first row of a scan; the saved candles in it were counted before.
        closes_before = F.col("n_closes") - F.size("closes")
        bars_before = F.col("n_bars") - F.when(F.col("bar").isNotNull(), 1).otherwise(0)
        counted = saved.select(*keys, closes_before.alias("_closes"), bars_before.alias("_bars"))
        before = lambda c: F.coalesce(F.col(c), F.lit(0)).alias("_before")
        zero = F.struct(*[F.lit(0.0).alias(c) for c in AVERAGES])
        old = saved.select(*keys, closes_before.alias("_before"), "averages", F.size("closes").alias("n"), F.posexplode("closes").alias("i", "c"))
        closes = closes.join(counted, keys, "left").select(*key, "close", before("_closes"), _none(AVERAGES).alias("_seed")).unionByName(
            old.select(*keys, F.col("c.at").alias(order), F.col("c.close").alias("close"), "_before",
                       F.when(F.col("i") == F.col("n") - 1, F.col("averages")).otherwise(zero).alias("_seed")))
        bars = bars.join(counted, keys, "left").select(*key, "high", "low", "close", before("_bars"), _none(TREND).alias("_seed")).unionByName(
            saved.filter(F.col("bar").isNotNull()).select(
                *keys, F.col("bar.at").alias(order), "bar.high", "bar.low", "bar.close", bars_before.alias("_before"), F.col("trend").alias("_seed")))

    a = trailing(rows, keys, order, ["close"], k=max(2, min_window)).filter(~F.col("_old"))
    closes_all = _values("close")
    prev = F.element_at(closes_all, -2)
    window_vals = F.slice(closes_all, F.greatest(F.size(closes_all) - min_window + 1, F.lit(1)), min_window)
    complete = (F.size(window_vals) == min_window) & \
        ~F.exists(window_vals, lambda x: x.isNull() | F.isnan(x))
    a = a.select(*candles.columns,
                 F.when(F.size(closes_all) >= 2, safe_log_ratio(F.col("close"), prev)).alias("returns"),
                 F.coalesce(complete & (F.col("close") == F.array_min(window_vals)),
                            F.lit(False)).alias("is_local_min"))

    b = trailing(closes, keys, order, ["close"], k=max(2, bb_window))
    vals = F.slice(_values("close"), F.greatest(F.size(_values("close")) - bb_window + 1, F.lit(1)), bb_window)
    full = F.size(vals) == bb_window
    b = b.withColumn("_mean", F.when(full, F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / bb_window))
    var = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + (x - F.col("_mean")) * (x - F.col("_mean"))) / bb_window
    b = b.withColumn("_sd", F.sqrt(var))
    d = F.col("close") - previous("_trail", "close")
    gain, loss = F.greatest(d, F.lit(0.0)), F.greatest(-d, F.lit(0.0))
    pos = F.col("_pos") + F.col("_before")
    seeded = {"_g": F.when(pos == 1, gain * period).when(pos >= 2, gain),
              "_l": F.when(pos == 1, loss * period).when(pos >= 2, loss),
              "_gz": F.when(pos >= 1, gain), "_lz": F.when(pos >= 1, loss)}
    b = ema(b, keys, order, {c: F.coalesce(F.col(f"_seed.{c}") * period, x) for c, x in seeded.items()},
            decay=1.0 - 1.0 / period, gain=1.0 / period, keep=["_mean", "_sd", "_before", "_seed"])
    tot = F.col("_g") + F.col("_l")
    b = b.filter(F.col("_seed").isNull()).select(
        *key, F.when((pos >= period) & (tot > 0), F.lit(100.0) * F.col("_g") / tot).alias("rsi"),
        F.when(pos >= period - 1,
               F.when(F.col("_lz") == 0, F.lit(100.0))
                .otherwise(F.lit(100.0) * F.col("_gz") / (F.col("_gz") + F.col("_lz")))).alias("rsi_lib"),
        (F.col("_mean") + bb_width * F.col("_sd")).alias("bb_upper"),
        (F.col("_mean") - bb_width * F.col("_sd")).alias("bb_lower"), *AVERAGES)
    return a.join(b, key, "left").join(_adx_scan(bars, period, keys, order), key, "left")


def panel_state(panel: DataFrame, saved: DataFrame | None = None, window: int = 20, keys: Sequence[str] = SERIES,
                order: str = "open_time") -> DataFrame:
    """What ``continued_panel`` needs to go on, after every time bucket of its result.

    Returns for each series and ``bucket``: the newest candles up to its end
    (``any``, ``closes`` with a close, ``bar`` with a full high/low/close), how
    many of the latter two there are, and the recursions' values.  ``saved``
    is the state the panel went on from.
    """
    keys, last = list(keys), window - 1
    candle = F.struct(F.col(order).alias("at"), "close")
    newest = lambda c: F.reverse(F.slice(F.sort_array(F.collect_list(c), asc=False), 1, last))
    closed, whole = ~is_missing("close"), _whole()
    parts = panel.groupBy(*keys, F.floor(F.col(order) / interval_span()).cast("long").alias("bucket")).agg(
        newest(candle).alias("any"), newest(F.when(closed, candle)).alias("closes"),
        F.max_by(F.struct(F.col(order).alias("at"), "high", "low", "close"), F.when(whole, F.col(order))).alias("bar"),
        F.count_if(closed).alias("n_closes"), F.count_if(whole).alias("n_bars"),
        F.max_by(F.struct(*AVERAGES), F.when(closed, F.col(order))).alias("averages"),
        F.max_by(F.struct(*TREND), F.when(whole, F.col(order))).alias("trend")).withColumn("_new", F.lit(True))
    if saved is not None:
        parts = parts.unionByName(saved.select(*[c for c in parts.columns if c != "_new"], F.lit(False).alias("_new")))
    w = Window.partitionBy(*keys).orderBy("bucket")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)

    def joined(c: str) -> Column:
        flat = F.flatten(F.collect_list(c).over(w.rowsBetween(1 - last, 0)))
        return F.slice(flat, F.greatest(F.size(flat) - last + 1, F.lit(1)), last).alias(c)

    return parts.select(
        *keys, "bucket", joined("any"), joined("closes"), F.last("bar", ignorenulls=True).over(upto).alias("bar"),
        F.sum("n_closes").over(upto).alias("n_closes"), F.sum("n_bars").over(upto).alias("n_bars"),
        F.last("averages", ignorenulls=True).over(upto).alias("averages"),
        F.last("trend", ignorenulls=True).over(upto).alias("trend"), "_new").filter("_new").drop("_new")


def rsi_window_drift(stored: DataFrame, period: int = 14, lookback: int = 28,
                     keys: Sequence[str] = SERIES, order: str = "open_time") -> DataFrame:
    """Poll-window RSI against full-history RSI for every candle that has both.

    One scan gives both: the trailing window feeds the windowed fold and the
    same positions feed the full-history recursion.
    """
    keys = list(keys)
    t = trailing(_present_closes(stored, keys, order), keys, order, ["close"], k=lookback)
    t = with_windowed_rsi(t, _values("close"), period, out="rsi_28")
    d = F.col("close") - previous("_trail", "close")
    gain, loss = F.greatest(d, F.lit(0.0)), F.greatest(-d, F.lit(0.0))
    pos = F.col("_pos")
    e = ema(t, keys, order, {"_g": F.when(pos == 1, gain * period).when(pos >= 2, gain),
                             "_l": F.when(pos == 1, loss * period).when(pos >= 2, loss)},
            decay=1.0 - 1.0 / period, gain=1.0 / period, keep=["rsi_28"])
    tot = F.col("_g") + F.col("_l")
    e = e.withColumn("rsi_full", F.when((pos >= period) & (tot > 0), F.lit(100.0) * F.col("_g") / tot))
    e = present_rows(e.filter(F.col("rsi_full").isNotNull()), "rsi_28")
    return e.select(*keys, order, "rsi_28", "rsi_full",
                    (F.col("rsi_28") - F.col("rsi_full")).alias("drift"),
                    (F.col("rsi_28") < 30).alias("oversold_28"),
                    (F.col("rsi_full") < 30).alias("oversold_full"))
