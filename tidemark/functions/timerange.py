"""Time bounds: absolute timestamps, epochs, 'now' and '<n><unit>-ago'."""

from __future__ import annotations

import datetime as dt
import re

UTC = dt.timezone.utc

# Units of relative bounds and fixed-width intervals, in milliseconds.
UNIT_MILLIS = {
    "ms": 1,
    "s": 1_000,
    "m": 60_000,
    "h": 3_600_000,
    "d": 86_400_000,
    "w": 604_800_000,
}

_AGO = re.compile(r"^(\d+)(ms|s|m|h|d|w)-ago$")
_WIDTH = re.compile(r"^(\d+)(ms|s|m|h|d|w)$")


def as_utc(value: dt.datetime) -> dt.datetime:
    """A datetime as an aware UTC datetime; naive values are taken as UTC."""
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def resolve_bound(bound, now: dt.datetime | None = None) -> dt.datetime:
    """Resolve a range bound to an aware UTC datetime.

    Accepts a datetime (naive means UTC), an epoch number (seconds below
    10**10, else milliseconds), 'now', or '<n><unit>-ago' with units
    ms, s, m, h, d and w.  ``now`` is resolved once by the caller.
    """
    if isinstance(bound, dt.datetime):
        return as_utc(bound)
    if isinstance(bound, dt.date):
        return dt.datetime(bound.year, bound.month, bound.day, tzinfo=UTC)
    if isinstance(bound, (int, float)) and not isinstance(bound, bool):
        millis = bound if abs(bound) >= 10**10 else bound * 1000
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=millis)
    if isinstance(bound, str):
        text = bound.strip()
        if now is None:
            now = dt.datetime.now(UTC)
        now = as_utc(now)
        if text == "now":
            return now
        m = _AGO.match(text)
        if m:
            return now - dt.timedelta(milliseconds=int(m.group(1)) * UNIT_MILLIS[m.group(2)])
        return as_utc(dt.datetime.fromisoformat(text))
    raise TypeError(f"unsupported time bound: {bound!r}")


def bound_millis(bound: dt.datetime) -> int:
    """Epoch milliseconds of a resolved bound, rounded down."""
    return (bound - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(milliseconds=1)


def interval_millis(interval: str) -> int:
    """Width in milliseconds of a fixed interval such as '15m' or '1h'."""
    m = _WIDTH.match(interval.strip())
    if not m or int(m.group(1)) <= 0:
        raise ValueError(f"not a fixed-width interval: {interval!r}")
    return int(m.group(1)) * UNIT_MILLIS[m.group(2)]
