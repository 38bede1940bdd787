"""Epoch numbers to timestamps and back, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An epoch whose absolute value reaches 10**10 is read as milliseconds,
# anything smaller as seconds (10**10 seconds lies in the year 2286).
MILLIS_THRESHOLD = 10**10
# Last representable millisecond: 9999-12-31 23:59:59.999 UTC.
MAX_EPOCH_MILLIS = 253402300799999


def epoch_unit(raw: Column) -> Column:
    """'ms' or 's', the unit an epoch number is read in."""
    return F.when(raw.isNull(), F.lit(None)).when(
        F.abs(raw) >= MILLIS_THRESHOLD, F.lit("ms")
    ).otherwise(F.lit("s"))


def epoch_millis(raw: Column, unit: str | None = None) -> Column:
    """Epoch milliseconds of a raw epoch in seconds or milliseconds.

    ``unit`` forces 's' or 'ms'; by default the magnitude decides.  Values
    that would overflow give NULL rather than an error.
    """
    raw = raw.cast("long")
    if unit == "ms":
        return raw
    seconds = F.when(F.abs(raw) <= MAX_EPOCH_MILLIS // 1000, raw * 1000)
    if unit == "s":
        return seconds
    return F.when(F.abs(raw) >= MILLIS_THRESHOLD, raw).otherwise(seconds)


def maybe_between(raw: Column, first_ms: int, last_ms: int) -> Column:
    """Whether a raw epoch, in whichever unit, can lie between two times.

    Compares the column itself, so a file reader can skip what is outside.
    A few other rows pass too; an exact test has to follow.
    """
    return raw.between(first_ms // 1000, last_ms // 1000) | raw.between(first_ms, last_ms)


def epoch_to_timestamp(raw: Column, unit: str | None = None) -> Column:
    """UTC timestamp of a raw epoch; NULL when negative or past year 9999."""
    ms = epoch_millis(raw, unit)
    ok = (raw >= 0) & ms.isNotNull() & (ms <= MAX_EPOCH_MILLIS)
    return F.when(ok, F.timestamp_millis(ms))


def to_epoch_millis(ts: Column) -> Column:
    """Integer epoch milliseconds of a timestamp (floored)."""
    return F.unix_millis(ts)


def floor_to_millis(ts: Column) -> Column:
    """Drop sub-millisecond precision of a timestamp."""
    return F.timestamp_millis(F.unix_millis(ts))


def utc_wall_clock(ts_ntz: Column) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as a UTC instant, whatever the
    session time zone is."""
    seconds = F.date_part(F.lit("SECOND"), ts_ntz)
    return F.make_timestamp(
        F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz),
        F.hour(ts_ntz), F.minute(ts_ntz), seconds, F.lit("UTC"),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / 86_400_000).cast("int"))
