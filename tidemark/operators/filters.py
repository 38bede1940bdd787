"""Time-range and tag filters over the point frame."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.tags import tag_predicate
from tidemark.functions.timerange import resolve_bound


def time_range(points: DataFrame, start=None, end=None, now: dt.datetime | None = None, ts: str = "ts") -> DataFrame:
    """Points with ``start <= ts <= end``; bounds may be relative to ``now``."""
    if start is not None:
        points = points.where(F.col(ts) >= F.lit(resolve_bound(start, now)))
    if end is not None:
        points = points.where(F.col(ts) <= F.lit(resolve_bound(end, now)))
    return points


def tag_filter(points: DataFrame, filters: Mapping[str, object] | None, tags: str = "tags") -> DataFrame:
    """Series whose tags satisfy every filter key.

    A filter value is a literal, a list of literals or 'a|b'; '*' accepts
    any value of a present key.  Matching is case-sensitive.
    """
    if not filters:
        return points
    return points.where(tag_predicate(F.col(tags), filters))


def select_metric(points: DataFrame, metric: str) -> DataFrame:
    """Points of one metric (exact, case-sensitive name)."""
    return points.where(F.col("metric") == F.lit(metric))
