"""Existing event tables as points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.epochs import floor_to_millis, utc_wall_clock
from tidemark.functions.tags import series_key
from tidemark.functions.timerange import as_utc


def events_between(events: DataFrame, start: dt.datetime, end: dt.datetime, ts: str = "ts") -> DataFrame:
    """Events from ``start`` to ``end``, and up to a millisecond later, as
    points are floored to milliseconds.  Compares the stored column, so a file
    reader can skip what is outside."""
    kind = dict(events.dtypes)[ts]
    start, end = (as_utc(bound) for bound in (start, end + dt.timedelta(milliseconds=1)))
    zone = "" if kind == "timestamp_ntz" else " UTC"
    first, last = (F.lit(f"{bound:%Y-%m-%d %H:%M:%S.%f}{zone}").cast(kind) for bound in (start, end))
    return events.where((F.col(ts) >= first) & (F.col(ts) < last))


def events_to_points(
    events: DataFrame,
    metric: str = "event_type",
    ts: str = "ts",
    value: str = "value",
    user: str = "user_id",
    shards: int = 4,
) -> DataFrame:
    """One point per event row: metric from ``event_type``, the wall-clock
    ``ts`` read as UTC and floored to the millisecond, ``value``, and tags
    ``{shard: user mod shards, user: user}`` as text (empty when the user is
    NULL).  Rows missing metric, time or value, or with a NaN value, give no
    point; repeated rows give repeated points."""
    ts_col = F.col(ts)
    if dict(events.dtypes)[ts] == "timestamp_ntz":
        ts_col = utc_wall_clock(ts_col)
    uid = F.col(user)
    tags = F.when(uid.isNull(), F.create_map().cast("map<string,string>")).otherwise(
        F.create_map(
            F.lit("shard"), (uid % shards).cast("string"),
            F.lit("user"), uid.cast("string"),
        )
    )
    points = events.where(
        F.col(metric).isNotNull() & F.col(ts).isNotNull() & F.col(value).isNotNull() & ~F.isnan(F.col(value))
    ).select(
        F.col(metric).alias("metric"),
        floor_to_millis(ts_col).alias("ts"),
        F.col(value).cast("double").alias("value"),
        tags.alias("tags"),
    )
    return points.withColumn("series_key", series_key(F.col("tags")))
