"""Timeframe labels and their durations.

The tracker knows eight candle timeframes.  Their lengths in minutes are:
1m = 1, 3m = 3, 5m = 5, 15m = 15, 1h = 60, 4h = 240, 1d = 1440, 1w = 10080.
A poll run covers seven of them; 1m is defined but never polled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.numeric import col_of

# Timeframe label -> length in minutes, in the tracker's own order.
TIMEFRAME_MINUTES = {
    "1m": 1,
    "3m": 3,
    "5m": 5,
    "15m": 15,
    "1h": 60,
    "4h": 240,
    "1d": 1440,
    "1w": 10080,
}

# The timeframes a poll run walks through, in its order (1m is never polled).
POLLED_TIMEFRAMES = ["1h", "1d", "4h", "15m", "5m", "3m", "1w"]

MINUTE_MS = 60_000
# Weekly candles open on Monday 00:00 UTC; the epoch fell on a Thursday.
WEEK_OFFSET_MS = 4 * 1440 * MINUTE_MS


def duration_ms(interval) -> Column:
    """Length in ms of a timeframe label; an unknown label raises an error."""
    interval = col_of(interval)
    lookup = F.create_map(*[x for k, v in TIMEFRAME_MINUTES.items()
                            for x in (F.lit(k), F.lit(v * MINUTE_MS))])
    found = F.try_element_at(lookup, interval)
    return F.when(found.isNotNull(), found).otherwise(
        F.raise_error(F.concat(F.lit("unknown timeframe label: "),
                               F.coalesce(interval, F.lit("NULL"))))).cast("long")


def label_ms(interval) -> Column:
    """Length in ms of any label made of a number and a unit, such as ``30m``, ``2h`` or ``1wk``.

    Units are m, h, d, w or wk, and M or mo (31 days, the longest month); other labels give NULL.
    """
    interval = col_of(interval)
    unit = F.regexp_extract(interval, r"^\d{1,9}([mhdwM]|wk|mo)$", 1)
    minutes = F.create_map(*[F.lit(x) for x in ("m", 1, "h", 60, "d", 1440, "w", 10080, "wk", 10080, "M", 44640, "mo", 44640)])
    count = F.regexp_extract(interval, r"^\d{1,9}", 0).try_cast("long")
    return count * F.try_element_at(minutes, unit) * F.lit(MINUTE_MS)
