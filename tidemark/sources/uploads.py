"""Bulk uploads: one row per series with parallel timestamp and value lists.

An upload is checked whole; an accepted upload becomes one point per value
position.  Lists without timestamps take the submission time.  Copies of an
upload (same ``upload_id``) count once; the de-duplication aggregates
map-side, so even a heavily repeated upload shrinks before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.epochs import epoch_millis, floor_to_millis, utc_date
from tidemark.functions.tags import has_duplicate_key, series_key, tags_from_pairs
from tidemark.functions.values import is_finite, trim_space

UPLOAD_RULES = ("metric", "tags", "length", "timestamp", "value")


def distinct_uploads(uploads: DataFrame) -> DataFrame:
    """One row per upload_id (copies are identical)."""
    return uploads.dropDuplicates(["upload_id"])


def upload_reason(uploads: DataFrame) -> DataFrame:
    """Uploads with ``reason``: the first rule broken, NULL when accepted."""
    ts = F.coalesce(F.col("timestamps"), F.array().cast("array<bigint>"))
    vals = F.coalesce(F.col("values"), F.array().cast("array<double>"))
    metric = F.col("metric")
    bad_metric = metric.isNull() | (trim_space(metric) == "")
    bad_tags = F.coalesce(has_duplicate_key(F.col("tags")), F.lit(False))
    bad_length = (F.size(ts) > 0) & (F.size(ts) != F.size(vals))
    bad_time = F.exists(ts, lambda t: t.isNull() | (t < 0))
    bad_value = F.exists(vals, lambda v: v.isNull() | ~is_finite(v))
    reason = (
        F.when(bad_metric, F.lit("metric"))
        .when(bad_tags, F.lit("tags"))
        .when(bad_length, F.lit("length"))
        .when(bad_time, F.lit("timestamp"))
        .when(bad_value, F.lit("value"))
    )
    return uploads.withColumn("reason", reason)


def rejected_uploads(checked: DataFrame) -> DataFrame:
    """Rejected uploads with their reason and number of values."""
    return checked.where(F.col("reason").isNotNull()).select(
        "upload_id", "reason", F.size(F.coalesce("values", F.array())).cast("int").alias("n_values")
    )


def upload_points(checked: DataFrame) -> DataFrame:
    """Points of the accepted uploads: one row per value position."""
    ok = checked.where(F.col("reason").isNull())
    tags = tags_from_pairs(F.col("tags"))
    exploded = ok.select(
        "upload_id",
        trim_space(F.col("metric")).alias("metric"),
        tags.alias("tags"),
        "timestamps",
        "submitted_at",
        F.posexplode("values").alias("pos", "value"),
    )
    stamped = F.when(
        F.size("timestamps") == 0, floor_to_millis(F.col("submitted_at"))
    ).otherwise(F.timestamp_millis(epoch_millis(F.try_element_at("timestamps", F.col("pos") + 1))))
    return exploded.select(
        "upload_id",
        F.col("pos").cast("int").alias("pos"),
        "metric",
        series_key(F.col("tags")).alias("series_key"),
        stamped.alias("ts"),
        "value",
        "tags",
    )


def upload_points_for_store(points: DataFrame) -> DataFrame:
    """Upload points in the store's point layout."""
    return points.select(
        "metric", "ts", "value", "tags", "series_key",
        utc_date(F.col("ts")).alias("day"),
        F.col("upload_id").alias("request_id"),
        F.lit(None).cast("timestamp").alias("received_at"),
    )
