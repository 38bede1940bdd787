"""Downsampling: one value per series and bucket, and bucket filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.context import kept
from tidemark.functions.aggregators import aggregate_column
from tidemark.functions.buckets import CALENDAR_UNITS, bucket_start, buckets_between
from tidemark.functions.tags import tags_of_key
from tidemark.functions.timerange import resolve_bound

SERIES = ("metric", "series_key")


def fill_value(policy) -> Column:
    """Column literal for a fill policy: 'zero', 'nan', 'null' or a number."""
    if policy is None or policy == "null":
        return F.lit(None).cast("double")
    if policy == "zero" or policy == 0:
        return F.lit(0.0)
    if policy == "nan":
        return F.lit(float("nan"))
    if isinstance(policy, (int, float)) and not isinstance(policy, bool):
        return F.lit(float(policy))
    raise ValueError(f"unknown fill policy {policy!r}; use 'zero', 'nan', 'null' or a number")


def downsample(
    points: DataFrame,
    interval: str,
    aggregator: str = "max",
    keys: Sequence[str] = SERIES,
    carry_tags: bool = True,
) -> DataFrame:
    """One row per (series, bucket) with points.

    ``value`` is the aggregate of the bucket's points and ``n_points`` their
    number, repeats included.  Buckets are labelled by their start.  The
    aggregation is partial per task first, so a hot series is combined
    map-side before the shuffle.
    """
    aggs = [aggregate_column(aggregator).alias("value"), F.count(F.lit(1)).alias("n_points")]
    by_key = "series_key" in keys
    if carry_tags and not by_key:
        aggs.append(F.first("tags").alias("tags"))
    down = (
        points.withColumn("bucket", bucket_start(F.col("ts"), interval))
        .groupBy(*keys, "bucket")
        .agg(*aggs)
    )
    return down.withColumn("tags", tags_of_key(F.col("series_key"))) if carry_tags and by_key else down


def first_last(points: DataFrame, interval: str, keys: Sequence[str] = SERIES) -> DataFrame:
    """First and last value per (series, bucket), ordered by (ts, value)."""
    pair = F.struct(F.col("ts").alias("t"), F.col("value").alias("v"))
    return (
        points.withColumn("bucket", bucket_start(F.col("ts"), interval))
        .groupBy(*keys, "bucket")
        .agg(F.min(pair)["v"].alias("first"), F.max(pair)["v"].alias("last"))
    )


def fill_buckets(
    downsampled: DataFrame,
    interval: str,
    start,
    end,
    policy="zero",
    keys: Sequence[str] = SERIES,
    now=None,
) -> DataFrame:
    """Give every series of ``downsampled`` every bucket from the bucket of
    ``start`` to the bucket of ``end``.

    ``interval`` may be a calendar unit.  Missing buckets get the policy's value
    (a zero fill is a real fill) and ``filled = true``.  The downsampled rows are kept
    once; the grid is generated per series with ``sequence`` and merged with them by a
    union and one aggregation, not a join.
    """
    downsampled = kept(downsampled)
    lo, hi = (F.lit(resolve_bound(bound, now)) for bound in (start, end))
    grid = (
        downsampled.select(*keys).distinct()
        .withColumn("bucket", F.explode(buckets_between(lo, hi, interval)))
        .withColumn("value", F.lit(None).cast("double"))
        .withColumn("real", F.lit(False))
    )
    data = downsampled.select(*keys, "bucket", "value", F.lit(True).alias("real"))
    merged = grid.unionByName(data).groupBy(*keys, "bucket").agg(
        F.max("real").alias("real"),
        F.max(F.when(F.col("real"), F.struct(F.col("value")))).alias("v"),
    )
    return merged.select(
        *keys,
        "bucket",
        F.when(F.col("real"), F.col("v.value")).otherwise(fill_value(policy)).alias("value"),
        (~F.col("real")).alias("filled"),
    )


def calendar_report(
    points: DataFrame,
    keys: Sequence[str] = SERIES,
    span: Sequence[str] = ("metric",),
    units: Sequence[str] = tuple(CALENDAR_UNITS),
) -> DataFrame:
    """Average and number of points of every series in every calendar period.

    Each series gets all periods from the first to the last in which any series
    of its ``span`` has a point; without points of its own, ``value`` is NULL and
    ``n_points`` 0.  Points are read once, into sums per month that all units add up.
    """
    months = kept(
        points.groupBy(*keys, bucket_start(F.col("ts"), "month").alias("month"))
        .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
    )
    spans = months.groupBy(*span).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    series = months.select(*keys).distinct().join(spans, list(span))

    def starts(unit: str, first: Column, last: Column) -> Column:
        return F.transform(
            buckets_between(first, last, unit), lambda b: F.struct(F.lit(unit).alias("unit"), b.alias("bucket"))
        )

    def periods(first: str, last: str) -> Column:
        return F.explode(F.flatten(F.array(*(starts(unit, F.col(first), F.col(last)) for unit in units)))).alias("_p")

    every = series.select(*keys, periods("first", "last"), F.lit(None).cast("double").alias("total"), F.lit(0).alias("n"))
    found = months.select(*keys, periods("month", "month"), "total", "n")
    merged = every.unionByName(found).groupBy(*keys, "_p").agg(F.sum("total").alias("total"), F.sum("n").alias("n_points"))
    return merged.select(*keys, "_p.unit", "_p.bucket", (F.col("total") / F.col("n_points")).alias("value"), "n_points")
