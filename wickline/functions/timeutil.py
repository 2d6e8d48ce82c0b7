"""Epoch, timestamp and wall-clock conversions.

Jobs run with the session time zone pinned to UTC (see ``wickline.session``),
so a TIMESTAMP prints as its UTC wall time and local wall times come from an
explicit zone name with its historical offset rules, never a fixed offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.numeric import col_of, nan_to_null

DEFAULT_ZONE = "America/Mexico_City"
MINUTE_TEXT = "yyyy-MM-dd HH:mm"
DAY_MS = 86_400_000


def epoch_millis(value) -> Column:
    """A landed epoch number as whole ms; values below 1e11 are seconds.

    The rule is decided per value.  NULL and NaN give NULL.
    """
    v = nan_to_null(value)
    whole = v.cast("long")
    return F.when(v.isNull(), F.lit(None).cast("long")) \
        .when(v < F.lit(1e11), whole * 1000).otherwise(whole)


def millis_of(ts) -> Column:
    """A TIMESTAMP as epoch ms."""
    return F.unix_millis(col_of(ts))


def to_timestamp_ms(ms) -> Column:
    """Epoch ms as a UTC instant."""
    return F.timestamp_millis(col_of(ms))


def utc_day(ms) -> Column:
    """Number of the UTC day of epoch ms, 0 for 1970-01-01."""
    return F.floor(col_of(ms) / F.lit(DAY_MS)).cast("long")


def local_wall_time(ms, zone: str = DEFAULT_ZONE) -> Column:
    """Wall time in ``zone`` of epoch ms, as a TIMESTAMP_NTZ."""
    return F.from_utc_timestamp(to_timestamp_ms(ms), zone).cast("timestamp_ntz")


def local_minute_text(ms, zone: str = DEFAULT_ZONE) -> Column:
    """Wall time in ``zone`` of epoch ms as 'yyyy-MM-dd HH:mm' text."""
    return F.date_format(F.from_utc_timestamp(to_timestamp_ms(ms), zone), MINUTE_TEXT)


def utc_calendar(ms) -> dict[str, Column]:
    """UTC year, month, day and date of epoch ms (not the local date)."""
    ts = to_timestamp_ms(ms)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "fecha": F.to_date(ts),
    }


def off_hours(ts, zone: str = DEFAULT_ZONE) -> Column:
    """True when the wall time of ``ts`` in ``zone`` is 18:00-01:59 or a weekend day."""
    local = F.from_utc_timestamp(col_of(ts), zone)
    hour = F.hour(local)
    weekend = F.dayofweek(local).isin(1, 7)  # Sunday = 1, Saturday = 7
    return (hour >= 18) | (hour < 2) | weekend
