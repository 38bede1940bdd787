"""Name lookup and profiles of the point store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.epochs import utc_date
from tidemark.functions.tags import tags_of_key

SUGGEST_KINDS = ("metrics", "tagk", "tagv")


def suggest(points: DataFrame, kind: str = "metrics", q: str = "", max_results: int = 9999) -> DataFrame:
    """Distinct metric names, tag keys or tag values starting with ``q``
    (case-sensitive), the first ``max_results`` in UTF-8 byte order, ranked
    from 1.

    Names are made distinct per task before the shuffle, and the top-k keeps
    at most ``max_results`` names per task, so the final single-partition
    ranking sees at most ``max_results`` rows per task.
    """
    if max_results <= 0:
        raise ValueError("max_results must be above 0")
    if kind == "metrics":
        names = points.select(F.col("metric").alias("name"))
    elif kind == "tagk":
        names = points.select(F.explode(F.map_keys("tags")).alias("name"))
    elif kind == "tagv":
        names = points.select(F.explode(F.map_values("tags")).alias("name"))
    else:
        raise ValueError(f"kind must be one of {SUGGEST_KINDS}")
    if q:
        names = names.where(F.col("name").startswith(F.lit(q)))
    top = names.distinct().orderBy("name").limit(max_results)
    return top.select(F.row_number().over(Window.orderBy("name")).cast("int").alias("rank"), "name")


def metric_statistics(points: DataFrame) -> DataFrame:
    """Per metric: points, distinct series, time span and value range."""
    return points.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("series_key").alias("n_series"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def series_catalog(points: DataFrame) -> DataFrame:
    """Per series: tags, points, time span and number of UTC days."""
    counted = points.groupBy("metric", "series_key").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(utc_date(F.col("ts"))).cast("int").alias("n_days"),
    )
    return counted.select(
        "metric", "series_key", tags_of_key(F.col("series_key")).alias("tags"), "n_points", "first_ts", "last_ts", "n_days"
    )
