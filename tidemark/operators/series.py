"""Series-level operators: duplicate resolution, rate, upsert, assembly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.neighbours import with_neighbours

SERIES = ("metric", "series_key")


def resolve_duplicates(points: DataFrame, keys: Sequence[str] = SERIES, with_stats: bool = False) -> DataFrame:
    """One point per (series, ts): the average of the points sharing it.

    ``with_stats`` adds ``n`` (their number) and ``spread`` (max - min).
    Tags are carried along.
    """
    aggs = [F.avg("value").alias("value"), F.first("tags").alias("tags")]
    if with_stats:
        aggs += [F.count(F.lit(1)).alias("n"), (F.max("value") - F.min("value")).alias("spread")]
    return points.groupBy(*keys, "ts").agg(*aggs)


def rate(points: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per-second rate of change of every series.

    Points sharing a timestamp are averaged first.  Every point but the
    first of its series gives ``(value - previous) / seconds between``, with
    millisecond precision; negative rates (counter resets) are kept.
    """
    unique = resolve_duplicates(points, keys)
    paired = with_neighbours(unique, keys, want_next=False).where(F.col("prev_ts").isNotNull())
    seconds = (F.unix_millis("ts") - F.unix_millis("prev_ts")) / 1000.0
    return paired.select(
        *keys, "tags", "ts", ((F.col("value") - F.col("prev_value")) / seconds).alias("rate")
    )


def growth(points: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """What every point of a counter adds to the one before it: ``grown``.

    A lower value than before means that the counter ``restarted`` from 0, so all of
    it is growth.  The first point of a series gives no row.  Timestamps must be
    unique per series; see ``upsert`` and ``resolve_duplicates``.
    """
    paired = with_neighbours(points, keys, want_next=False).where(F.col("prev_ts").isNotNull())
    restarted = F.col("value") < F.col("prev_value")
    grown = F.when(restarted, F.col("value")).otherwise(F.col("value") - F.col("prev_value"))
    return paired.select(*keys, "tags", "ts", grown.alias("grown"), restarted.alias("restarted"))


def upsert(points: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One row per (series, ts): the latest received point wins; ties go to
    the larger request_id, then the larger value.

    Deterministic and idempotent, so merging a store with itself, or with
    its input in any number of pieces, gives the same rows.
    """
    winner = F.max(F.struct(F.col("received_at"), F.col("request_id"), F.col("value")))
    return points.groupBy(*keys, "ts").agg(winner.alias("w"), F.first("tags").alias("tags")).select(
        *keys, "ts",
        F.col("w.value").alias("value"),
        "tags",
        F.col("w.request_id").alias("request_id"),
        F.col("w.received_at").alias("received_at"),
    )


def assemble(points: DataFrame, keys: Sequence[str] = SERIES, ts: str = "ts", value: str = "value",
             carry_tags: bool = True) -> DataFrame:
    """One row per series with parallel ``timestamps`` and ``values`` lists,
    ordered by time, then value; ``n_points`` is their length."""
    aggs = [F.array_sort(F.collect_list(F.struct(F.col(ts).alias("t"), F.col(value).alias("v")))).alias("_pts")]
    if carry_tags:
        aggs.append(F.first("tags").alias("tags"))
    df = points.groupBy(*keys).agg(*aggs)
    cols = [*keys] + (["tags"] if carry_tags else [])
    return df.select(
        *cols,
        F.col("_pts.t").alias("timestamps"),
        F.col("_pts.v").alias("values"),
        F.size("_pts").alias("n_points"),
    )
