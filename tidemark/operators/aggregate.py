"""Aggregation across series: per timestamp, optionally per tag group."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.aggregators import NONE, aggregate_column
from tidemark.functions.tags import project_tags, series_key


def with_group_key(points: DataFrame, group_tags: Iterable[str] = (), tags: str = "tags") -> DataFrame:
    """Add ``group_key``: the series key of just the grouped tag keys."""
    return points.withColumn("group_key", series_key(project_tags(F.col(tags), group_tags)))


def aggregate_across(
    points: DataFrame,
    aggregators: str | Sequence[str] = "sum",
    group_tags: Iterable[str] = (),
    by: Sequence[str] = ("metric",),
    ts: str = "ts",
    count_series: bool = False,
) -> DataFrame:
    """Combine all series of each (``by``, tag group) at each exact timestamp.

    With one aggregator name the result column is ``value``; with a list,
    one column per name.  ``group_tags`` adds ``group_key``.  The aggregator
    'none' keeps every series apart, whatever the group, under its own series
    key; it can't be mixed with others.  Repeats count each time.  ``count_series`` adds ``n_series``, the distinct series that
    contribute.
    """
    names = [aggregators] if isinstance(aggregators, str) else list(aggregators)
    if NONE in names and len(names) > 1:
        raise ValueError("'none' keeps series apart and can't be computed together with other aggregators")
    df = points.withColumn("group_key", F.col("series_key")) if NONE in names else with_group_key(points, group_tags)
    aggs = [aggregate_column(n, ts=ts).alias("value" if isinstance(aggregators, str) else n) for n in names]
    if count_series:
        aggs.append(F.count_distinct("series_key").alias("n_series"))
    return df.groupBy(*by, "group_key", ts).agg(*aggs)


def merge_series(results: DataFrame, ts: str = "ts", value: str = "value") -> DataFrame:
    """Add up every series at equal timestamps into one series, in ts order.
    A series without a point at a timestamp adds nothing there."""
    return results.groupBy(ts).agg(F.sum(F.nanvl(F.col(value), F.lit(None).cast("double"))).alias(value)).orderBy(ts)
