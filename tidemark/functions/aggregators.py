"""The fixed registry of aggregators, shared by downsampling and by
aggregation across series.

Every aggregator skips NULL and NaN inputs; with nothing left, ``count`` gives
0 and the others give NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(value: Column) -> Column:
    """The value with NaN turned into NULL, so aggregates skip both."""
    return F.nanvl(value, F.lit(None).cast("double"))


def _percentile(p: float) -> Callable[[Column], Column]:
    return lambda v: F.percentile(present(v), F.lit(p))


# Name -> function of the value column.  'first' and 'last' need the time
# column too and are built in ``aggregate_column``.
_SIMPLE: dict[str, Callable[[Column], Column]] = {
    "sum": lambda v: F.sum(present(v)),
    "min": lambda v: F.min(present(v)),
    "max": lambda v: F.max(present(v)),
    "avg": lambda v: F.avg(present(v)),
    "count": lambda v: F.count(present(v)),
    "dev": lambda v: F.stddev_pop(present(v)),
    "median": _percentile(0.5),
    "p50": _percentile(0.5),
    "p75": _percentile(0.75),
    "p90": _percentile(0.9),
    "p95": _percentile(0.95),
    "p99": _percentile(0.99),
}

#: Leaves series apart: each is a group of its own.  Only points of one series that
#: share a timestamp are combined, by their average.
NONE = "none"

AGGREGATORS = tuple(_SIMPLE) + ("first", "last", NONE)


def aggregate_column(name: str, value: str = "value", ts: str = "ts") -> Column:
    """Aggregate expression for a registry name over ``value`` (and ``ts``)."""
    v = F.col(value)
    if name == NONE:
        name = "avg"
    if name in _SIMPLE:
        return _SIMPLE[name](v)
    if name in ("first", "last"):
        keyed = F.when(present(v).isNotNull(), F.struct(F.col(ts).alias("t"), v.alias("v")))
        picked = F.min(keyed) if name == "first" else F.max(keyed)
        return picked["v"]
    raise ValueError(f"unknown aggregator {name!r}; known: {', '.join(AGGREGATORS)}")
