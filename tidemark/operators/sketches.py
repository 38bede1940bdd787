"""Bounded-error summaries: percentiles per bucket and distinct series counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.buckets import bucket_start
from tidemark.functions.epochs import utc_date

SERIES = ("metric", "series_key")


def percentiles(points: DataFrame, keys: Sequence[str], wanted: Mapping[str, float]) -> DataFrame:
    """Per ``keys``, the number of values ``n`` and a column for each name in
    ``wanted`` with that percentile (0 to 1).

    Exact, and interpolated between the two nearest values.  Equal values are
    counted before they are shuffled; a running count over the sorted values
    then tells which two surround the wanted place.  A big group is sorted on
    disk if need be, never held in memory.
    """
    counted = points.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_times"))
    group = Window.partitionBy(*keys)
    so_far = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_upto", F.sum("_times").over(so_far)).withColumn("n", F.sum("_times").over(group))

    def at(p: float) -> Column:
        place = F.lit(p) * (F.col("n") - 1)
        low, high = (F.min(F.when(F.col("_upto") > end(place), F.col("value"))) for end in (F.floor, F.ceil))
        part = F.first(place - F.floor(place))
        return (1 - part) * low + part * high

    return ranked.groupBy(*keys).agg(F.first("n").alias("n"), *[at(p).alias(name) for name, p in wanted.items()])


def bucket_percentile(
    points: DataFrame, p: float = 0.95, interval: str = "1h", keys: Sequence[str] = SERIES
) -> DataFrame:
    """The p-th percentile of every (series, bucket), with its count ``n``."""
    in_buckets = points.withColumn("bucket", bucket_start(F.col("ts"), interval))
    return percentiles(in_buckets, [*keys, "bucket"], {f"p{round(p * 100)}": p})


def series_count_per_day(points: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per (metric, UTC day): exact points and a HyperLogLog++ estimate of the
    distinct series, with the given relative standard deviation."""
    return points.groupBy("metric", utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.approx_count_distinct("series_key", rsd=relative_error).alias("n_series"),
    )
