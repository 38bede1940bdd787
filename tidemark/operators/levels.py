"""Hourly levels: hours that depart from a series' habit, and metrics that rise
and fall together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.context import kept
from tidemark.functions.buckets import bucket_start
from tidemark.operators.series import SERIES
from tidemark.operators.sketches import percentiles

#: Levels closer than this share of their size differ by rounding only.
ROUNDING = 1e-12


def _difference(a: Column, b: Column) -> Column:
    """``a - b``, 0 if they differ by rounding only."""
    return F.when(F.abs(a - b) > ROUNDING * F.greatest(F.abs(a), F.abs(b)), a - b).otherwise(0.0)


def hourly_levels(points: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """The average value of every group of ``keys`` in every UTC hour with points."""
    return points.groupBy(*keys, bucket_start(F.col("ts"), "1h").alias("hour")).agg(F.avg("value").alias("level"))


def unusual_hours(points: DataFrame, threshold: float = 3.5, keys: Sequence[str] = SERIES) -> DataFrame:
    """Hours whose level is unusual for the series at that hour of the day.

    ``usual`` is the median level at the same hour of the day.  ``score`` relates
    the distance from it to the median distance of all the series' hours, scaled
    such that it counts standard deviations if levels are normally distributed.
    Series that hardly ever leave their usual level have no unusual hours.
    """
    keys = list(keys)
    hour_of_day = (F.floor(F.unix_millis("hour") / 3_600_000) % 24).cast("int")
    levels = kept(hourly_levels(points, keys).withColumn("_of_day", hour_of_day))
    usual = percentiles(levels.withColumnRenamed("level", "value"), [*keys, "_of_day"], {"usual": 0.5}).drop("n")
    apart = kept(levels.join(usual, [*keys, "_of_day"]).withColumn("_apart", _difference(F.col("level"), F.col("usual"))))
    spread = percentiles(apart.select(*keys, F.abs("_apart").alias("value")), keys, {"_spread": 0.5}).where(F.col("_spread") > 0)
    score = 0.6745 * F.col("_apart") / F.col("_spread")
    return (
        apart.join(spread, keys).withColumn("score", score).where(F.abs("score") > threshold)
        .select(*keys, "hour", "level", "usual", "score")
    )


def correlated_metrics(points: DataFrame, group: str, least_hours: int = 3) -> DataFrame:
    """Pearson correlation of the hourly levels of every two metrics of a group,
    over the hours in which both have points.

    ``correlation`` is NULL if either level never changes in these hours.  Points
    are reduced to levels first; levels then meet by group and hour, so a busy
    group is spread over its hours.
    """
    levels = kept(hourly_levels(points.where(F.col(group).isNotNull()), [group, "metric"]))
    a = levels.select(group, "hour", F.col("metric").alias("metric_a"), F.col("level").alias("a"))
    b = levels.select(group, "hour", F.col("metric").alias("metric_b"), F.col("level").alias("b"))
    changes = [_difference(F.max(x), F.min(x)) > 0 for x in "ab"]
    ratio = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        a.join(b, [group, "hour"]).where(F.col("metric_a") < F.col("metric_b")).groupBy(group, "metric_a", "metric_b")
        .agg(F.count("*").alias("n_hours"), F.when(changes[0] & changes[1], F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))).alias("correlation"))
        .where(F.col("n_hours") >= least_hours)
    )
