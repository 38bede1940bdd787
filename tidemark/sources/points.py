"""Collector points: read with an explicit schema, validate, normalize.

A raw row is ``(request_id, metric, ts, value, tags, received_at)`` with the
metric, epoch and value as sent.  ``validate_points`` adds a ``reason`` column
naming the first rule a row breaks (NULL for a valid row); the valid rows are
normalized into the point frame and the others form the quarantine.  Both
sides come from one projection, so a single scan feeds both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.context import session_columns, spread_scan
from tidemark.functions.epochs import MAX_EPOCH_MILLIS, epoch_millis, maybe_between, utc_date
from tidemark.functions.tags import complete_pairs, sorted_series_key, tags_from_complete_pairs
from tidemark.functions.timerange import UTC, bound_millis, resolve_bound
from tidemark.functions.values import parse_number, trim_space
from tidemark.operators.filters import time_range

TAG_PAIRS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)

RAW_POINT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("tags", TAG_PAIRS),
    T.StructField("received_at", T.TimestampType()),
])

POINT_COLUMNS = ["metric", "ts", "value", "tags", "series_key", "day", "request_id", "received_at"]
QUARANTINE_COLUMNS = ["request_id", "received_at", "metric", "ts", "value", "reason"]

# Rules in the order they are checked; the first one broken is the reason.
RULES = ("metric", "ts", "value", "tags")


def read_raw_points(spark: SparkSession, path: str) -> DataFrame:
    """Raw collector points from Parquet, with the explicit raw schema."""
    return spread_scan(spark.read.schema(RAW_POINT_SCHEMA).parquet(path))


# Helper columns computed once per row by ``validate_points`` and read by
# both the rule check and the normalization.
HELPERS = ("_metric", "_ms", "_number", "_pairs")


def _reason(metric: Column, ts: Column, ms: Column, number: Column, pairs: Column, maybe_repeated: Column) -> Column:
    keys = pairs["key"]
    return (
        F.when(metric.isNull() | (metric == ""), F.lit("metric"))
        .when(ts.isNull() | (ts < 0) | ms.isNull() | (ms > MAX_EPOCH_MILLIS), F.lit("ts"))
        .when(number.isNull(), F.lit("value"))
        .when(maybe_repeated & (F.size(F.array_distinct(keys)) != F.size(keys)), F.lit("tags"))
    )


def _maybe_repeated(tags: Column) -> Column:
    """False if no key of the pairs as sent repeats, complete or not; this is
    quick to tell and spares most rows the exact test."""
    return F.coalesce(F.size(F.array_distinct(tags["key"])) != F.size(tags), F.lit(False))


def rejection_reason(metric: Column, ts: Column, value: Column, tags: Column) -> Column:
    """First broken rule of a raw point, or NULL when it is valid."""
    return _reason(trim_space(metric), ts, epoch_millis(ts), parse_number(value), complete_pairs(tags), _maybe_repeated(tags))


def validate_points(raw: DataFrame) -> DataFrame:
    """Raw rows with a ``reason`` column (NULL when valid).

    The trimmed metric, epoch milliseconds, parsed value and complete tag
    pairs are computed once, as helper columns, and both the rules and
    ``normalize_points`` read them.
    """
    helpers, reason = session_columns("point-validation", _validation_columns)
    return raw.select("*", *helpers).withColumn("reason", reason)


def _validation_columns():
    helpers = [
        trim_space(F.col("metric")).alias("_metric"),
        epoch_millis(F.col("ts")).alias("_ms"),
        parse_number(F.col("value")).alias("_number"),
        complete_pairs(F.col("tags")).alias("_pairs"),
    ]
    reason = _reason(F.col("_metric"), F.col("ts"), F.col("_ms"), F.col("_number"), F.col("_pairs"), _maybe_repeated(F.col("tags")))
    return helpers, reason


def normalize_points(checked: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid rows as points: trimmed metric, UTC time, double value, sorted
    tag map, series key and UTC day; request_id, received_at and any
    ``extra`` columns copied."""
    first, second = session_columns("point-normalization", _normalization_columns)
    valid = checked.where(F.col("reason").isNull())
    return valid.select(*first, *extra).select(*second, *extra)


def _normalization_columns():
    first = [
        F.col("_metric").alias("metric"),
        F.timestamp_millis(F.col("_ms")).alias("ts"),
        F.col("_number").alias("value"),
        tags_from_complete_pairs(F.col("_pairs")).alias("tags"),
        F.col("request_id"),
        F.col("received_at"),
    ]
    second = [
        F.col("metric"), F.col("ts"), F.col("value"), F.col("tags"),
        sorted_series_key(F.col("tags")).alias("series_key"),
        utc_date(F.col("ts")).alias("day"),
        F.col("request_id"), F.col("received_at"),
    ]
    return first, second


def tag_order(pairs: Column) -> Column:
    """The keys of the complete tag pairs in the order they were sent."""
    return F.transform(complete_pairs(pairs), lambda p: p["key"])


def quarantined_points(checked: DataFrame) -> DataFrame:
    """Rejected raw rows, exactly as sent, with the first broken rule."""
    return checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def valid_points(raw: DataFrame) -> DataFrame:
    """The point frame of the valid rows of a raw collector table."""
    return normalize_points(validate_points(raw))


def load_points(
    spark: SparkSession, path: str, metrics=None, start=None, end=None, now: dt.datetime | None = None
) -> DataFrame:
    """Valid points of a raw Parquet table, optionally only some metrics and
    those with ``start <= ts <= end`` (see ``time_range``).

    The metric restriction is applied to the normalized name right after
    validation, before any shuffle.  A raw metric whose trimmed text is a
    wanted name contains that name, so a ``contains`` test on the raw column
    (which Parquet evaluates in the reader, skipping row groups by their
    dictionaries) runs first and the exact test after validation.  The time
    range is likewise tested on the raw epoch, then exactly.
    """
    raw = read_raw_points(spark, path)
    if start is not None or end is not None:
        now = now or dt.datetime.now(UTC)
        start, end = (None if bound is None else resolve_bound(bound, now) for bound in (start, end))
        first = 0 if start is None else bound_millis(start)
        raw = raw.where(maybe_between(F.col("ts"), first, MAX_EPOCH_MILLIS if end is None else bound_millis(end)))
    return time_range(_points_of(raw, metrics), start, end)


def _points_of(raw: DataFrame, metrics) -> DataFrame:
    if metrics is None:
        return valid_points(raw)
    names = [metrics] if isinstance(metrics, str) else list(metrics)
    if not names:
        return valid_points(raw.where(F.lit(False)))
    maybe = F.col("metric").contains(names[0])
    for name in names[1:]:
        maybe = maybe | F.col("metric").contains(name)
    return valid_points(raw.where(maybe)).where(F.col("metric").isin(names))
