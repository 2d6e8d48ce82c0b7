"""Symbol and message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.numeric import scaled_round, col_of

WARNING_SIGN = "⚠️"
RSI_UNDER_30 = "RSI_UNDER_30"
RSI_OVER_70 = "RSI_OVER_70"
ADX_OVER_25 = "ADX_OVER_25"
FETCH_ERROR_PREFIX = "error al buscar informacion de "


def base_symbol(symbol) -> Column:
    """Base asset of a trading pair: the text before the first '/', else the whole symbol."""
    return F.substring_index(col_of(symbol), "/", 1)


def clean_symbol(symbol) -> Column:
    """Hand-typed watchlist symbol: trimmed and upper-cased."""
    return F.upper(F.trim(col_of(symbol)))


def fixed2(x) -> Column:
    """``x`` as text with exactly two decimals, correctly rounded.

    The result is the decimal nearest to the exact binary value of the double,
    ties to even, the way Python's ``format(x, '.2f')`` prints it.
    """
    x = col_of(x)
    cents, _ = scaled_round(x, 2)
    # Python keeps the sign of values that round to zero ("-0.00"), that of
    # -0.0 included; the text form of the double carries that sign.
    sign = F.when(F.startswith(x.cast("string"), F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    text = F.concat(sign, F.format_string("%d.%02d", F.floor(cents / 100).cast("long"),
                                          F.pmod(cents, F.lit(100))))
    return F.when(x.isNull(), F.lit(None).cast("string")) \
        .when(F.isnan(x), F.lit("nan")) \
        .when(x == float("inf"), F.lit("inf")).when(x == float("-inf"), F.lit("-inf")).otherwise(text)


def alert_message(symbol, interval, local_time, value, name: str = "RSI") -> Column:
    """Three-line alert text: warning sign, indicator, symbol and interval; local time; value to 2 places."""
    return F.concat(F.lit(f"{WARNING_SIGN} {name} "), col_of(symbol), F.lit(" "), col_of(interval),
                    F.lit("\n"), col_of(local_time), F.lit(f"\n{name} = "), fixed2(value))
