"""Previous and next point of every point of a series, without putting a
whole series into one task.

A window over a whole series is a single task per series.  Here the window
runs per (series, chunk) with chunks of one hour by default; the first and
last point of each chunk take their missing neighbour from the nearest chunk
with points, found on a small table of one row per (series, chunk).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def with_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    value: str = "value",
    chunk_ms: int = HOUR_MS,
    want_next: bool = True,
) -> DataFrame:
    """Add ``prev_ts``, ``prev_value`` (and ``next_ts``, ``next_value``).

    Timestamps must be unique per series (resolve duplicates first).
    """
    keys = list(keys)
    df = points.withColumn("_chunk", F.floor(F.unix_millis(F.col(ts)) / chunk_ms))
    w = Window.partitionBy(*keys, "_chunk").orderBy(ts)
    df = df.withColumn("prev_ts", F.lag(ts).over(w)).withColumn("prev_value", F.lag(value).over(w))
    if want_next:
        df = df.withColumn("next_ts", F.lead(ts).over(w)).withColumn("next_value", F.lead(value).over(w))

    pair = F.struct(F.col(ts).alias("t"), F.col(value).alias("v"))
    edges = points.withColumn("_chunk", F.floor(F.unix_millis(F.col(ts)) / chunk_ms)).groupBy(*keys, "_chunk").agg(
        F.min(pair).alias("_first"), F.max(pair).alias("_last")
    )
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    edges = edges.select(
        *keys, "_chunk",
        F.lag("_last").over(wc).alias("_before"),
        F.lead("_first").over(wc).alias("_after"),
    )
    df = df.join(edges, on=[*keys, "_chunk"], how="left")
    df = df.withColumn("prev_value", F.when(F.col("prev_ts").isNull(), F.col("_before.v")).otherwise(F.col("prev_value")))
    df = df.withColumn("prev_ts", F.coalesce(F.col("prev_ts"), F.col("_before.t")))
    if want_next:
        df = df.withColumn("next_value", F.when(F.col("next_ts").isNull(), F.col("_after.v")).otherwise(F.col("next_value")))
        df = df.withColumn("next_ts", F.coalesce(F.col("next_ts"), F.col("_after.t")))
    return df.drop("_chunk", "_before", "_after")
