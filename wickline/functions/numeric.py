"""NaN and NULL handling for double columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def is_missing(c) -> Column:
    """True for NULL or NaN.  Never NULL itself."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def safe_log_ratio(num, den) -> Column:
    """ln(num / den); NULL when either side is missing or the ratio is not positive."""
    num, den = col_of(num), col_of(den)
    ratio = F.try_divide(nan_to_null(num), nan_to_null(den))
    return F.when(ratio > 0, F.log(ratio))


def scaled_round(x: Column, places: int) -> tuple[Column, Column]:
    """Sign-free scaled integer of |x| rounded to ``places`` decimals, and |x| < 0 flag.

    The rounding is that of the exact binary value of the double, ties to
    even, as Python's ``round`` and ``format`` do.  Java's formatter and
    Spark's ``round`` round the shortest decimal form instead, so 2.675 (really
    2.67499999...) would become 2.68.  The comparison with the half-way point
    is exact: |x| is split into two halves of at most 27 bits (Veltkamp), whose
    products with 10^places stay exact in a double for places <= 6.
    """
    if not 0 <= places <= 6:
        raise ValueError("places must lie in 0..6")
    scale = float(10 ** places)
    # Infinities and NaN never reach the integer step (callers print them apart).
    ax = F.when(F.abs(x) < float("inf"), F.abs(x)).otherwise(F.lit(0.0))
    k = F.floor(ax * scale)
    c = ax * 134217729.0
    hi = c - (c - ax)
    lo = ax - hi
    diff = (hi * scale - (k.cast("double") + 0.5)) + lo * scale
    up = (diff > 0) | ((diff == 0) & (F.pmod(k, F.lit(2)) == 1))
    return (k + F.when(up, 1).otherwise(0)).cast("long"), x < 0


def round_exact(c, places: int) -> Column:
    """Round a double to ``places`` decimals the way Python's ``round`` does."""
    x = col_of(c)
    scaled, negative = scaled_round(x, places)
    value = scaled.cast("double") / float(10 ** places)
    value = F.when(negative, -value).otherwise(value)
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(value)
