"""Bucket labels for downsampling: epoch-aligned widths and calendar units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.epochs import utc_date
from tidemark.functions.timerange import interval_millis

#: Calendar units and their months.
CALENDAR_UNITS = {"month": 1, "quarter": 3, "year": 12}


def bucket_start(ts: Column, interval: str) -> Column:
    """Start of the bucket holding ``ts``.

    ``interval`` is a fixed width ('1m', '1h', '1d', ...) aligned to the epoch,
    so '1d' buckets are UTC days and '1w' buckets start on Thursdays; or a
    calendar unit ('month', 'quarter', 'year') in UTC.
    """
    if interval in CALENDAR_UNITS:
        return calendar_bucket(ts, interval)
    width = interval_millis(interval)
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(width)))


def calendar_bucket(ts: Column, unit: str) -> Column:
    """First instant (UTC) of the calendar month, quarter or year of ``ts``."""
    day = F.date_from_unix_date(F.floor(F.unix_millis(ts) / 86_400_000).cast("int"))
    year = F.year(day)
    if unit == "month":
        month = F.month(day)
    elif unit == "quarter":
        month = (F.quarter(day) - 1) * 3 + 1
    elif unit == "year":
        month = F.lit(1)
    else:
        raise ValueError(f"unknown calendar unit: {unit!r}")
    return F.make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def buckets_between(first: Column, last: Column, interval: str) -> Column:
    """Starts of all buckets from the one holding ``first`` to the one holding
    ``last``, as a list; calendar units are in UTC."""
    first, last = bucket_start(first, interval), bucket_start(last, interval)
    if interval not in CALENDAR_UNITS:
        steps = F.sequence(F.unix_millis(first), F.unix_millis(last), F.lit(interval_millis(interval)))
        return F.transform(steps, F.timestamp_millis)
    months = F.expr(f"INTERVAL '{CALENDAR_UNITS[interval]}' MONTH")
    return F.transform(F.sequence(utc_date(first), utc_date(last), months), lambda d: F.timestamp_seconds(F.unix_date(d).cast("long") * 86_400))
