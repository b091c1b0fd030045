"""Date and time column expressions.

Timestamps in this package are zone-less (``TIMESTAMP_NTZ``); every expression here is
independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(c))


def from_epoch_micros(c) -> Column:
    return F.timestamp_add("MICROSECOND", _col(c), F.expr(_EPOCH))


def ceil_time(c, minutes: int) -> Column:
    """Round a zone-less timestamp up to a multiple of ``minutes`` from the epoch; exact
    multiples stay."""
    step = minutes * 60 * 1_000_000
    m = epoch_micros(c)
    return from_epoch_micros(F.ceil(m / F.lit(step)).cast("long") * F.lit(step))


def floor_time(c, minutes: int) -> Column:
    step = minutes * 60 * 1_000_000
    m = epoch_micros(c)
    return from_epoch_micros(F.floor(m / F.lit(step)).cast("long") * F.lit(step))


def is_weekend(c, tz: str = "America/New_York") -> Column:
    """1 when the zone-less UTC time ``c`` shown in ``tz`` falls on Saturday or Sunday."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(c))
    return F.when(F.dayofweek(local).isin(1, 7), 1).otherwise(0)


def epoch_millis_date(c) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86_400_000)).cast("int"))


def elapsed_years(start, end) -> Column:
    """Whole years between two dates counted as floor(days / 365.25)."""
    return F.floor(F.datediff(_col(end), _col(start)) / F.lit(365.25)).cast("int")


def month_bounds(c, offset: int = 0) -> dict:
    """First day, last day, year and month of the month ``offset`` months from ``c``."""
    shifted = F.add_months(F.trunc(_col(c), "month"), offset)
    return {
        "first_day": shifted,
        "last_day": F.last_day(shifted),
        "year": F.year(shifted),
        "month": F.month(shifted),
        "month_name": F.date_format(shifted, "MMMM"),
    }


def rollback_weekend(d) -> Column:
    """A Saturday or Sunday rolls back to the Friday before it."""
    col = _col(d)
    dow = F.dayofweek(col)
    return F.when(dow == 7, F.date_sub(col, 1)).when(dow == 1, F.date_sub(col, 2)).otherwise(col)


def parse_date(c, kind: str = "pattern", pattern: str = "yyyy-MM-dd") -> Column:
    """Text or numbers to a date: a pattern, a yyyymm code, epoch milliseconds or a
    spreadsheet serial day number (days after 1899-12-30)."""
    col = _col(c)
    if kind == "pattern":
        return F.to_date(F.try_to_timestamp(col, F.lit(pattern)))
    if kind == "yyyymm":
        v = col.try_cast("int")
        return F.make_date(F.floor(v / 100).cast("int"), (v % 100).cast("int"), F.lit(1))
    if kind == "epoch_millis":
        return epoch_millis_date(col)
    if kind == "serial":
        return F.date_add(F.lit("1899-12-30").cast("date"), col.try_cast("int"))
    raise ValueError(f"unknown date kind {kind!r}")


def ntz(value) -> Column:
    """A zone-less timestamp literal: the wall-clock value as written, whatever the session
    time zone (a plain datetime literal would be read in the session zone)."""
    if isinstance(value, dt.datetime):
        return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))
    return F.lit(value)
