"""Trend and season of monthly and quarterly series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.context import kept


def seasonally_adjusted(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``trend``, ``season`` and ``adjusted`` value of every series at each of its
    times.

    A series has four periods a year if all its points lie in the first months
    of quarters, else twelve.  Points that share a time are averaged.  The trend is
    the mean over one year around a period, its ends at half weight; it is NULL
    where a period is missing.  The season of a month is its mean distance from the
    trend, shifted so that a series' seasons add up to 0; a series in which a month
    never has a trend has no season and no adjusted values.
    """
    keys = list(keys)
    series = Window.partitionBy(*keys)
    month = F.month("ts")
    values = points.groupBy(*keys, "ts").agg(F.avg("value").alias("value")).select(
        "*", month.alias("_month"), (12 * F.year("ts") + month).alias("_at"),
        F.when(F.bool_and(month % 3 == 1).over(series), 4).otherwise(12).alias("_periods"),
    )
    in_order = series.orderBy("_at")
    # Quarters are three months apart, so half a year is six months for both kinds.
    year, first, last = (in_order.rangeBetween(*ends) for ends in ((-6, 6), (-6, -6), (6, 6)))
    total = F.sum("value").over(year) - (F.sum("value").over(first) + F.sum("value").over(last)) / 2
    whole = F.count("value").over(year) == F.col("_periods") + 1
    trends = kept(values.withColumn("trend", F.when(whole, total / F.col("_periods"))))
    means = trends.groupBy(*keys, "_month", "_periods").agg(F.avg(F.col("value") - F.col("trend")).alias("_mean"))
    complete = F.count("_mean").over(series) == F.col("_periods")
    seasons = means.select(*keys, "_month", F.when(complete, F.col("_mean") - F.avg("_mean").over(series)).alias("season"))
    return trends.join(seasons, [*keys, "_month"]).select(
        *keys, "ts", "value", "trend", "season", (F.col("value") - F.col("season")).alias("adjusted")
    )
