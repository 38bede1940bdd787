"""Series cut into write payloads, and series exported as JSON lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.tags import tags_of_key
from tidemark.operators.series import resolve_duplicates

SERIES = ("metric", "series_key")
HOUR_MS = 3_600_000


def number_points(points: DataFrame, keys: Sequence[str] = SERIES, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Add ``seq``: the 0-based position of each point in its series,
    ordered by (ts, value).

    Positions are computed per (series, hour) and shifted by the number of
    points of the series in earlier hours, which a table of one row per
    (series, hour) provides.  No task ever holds a whole series, and a hot
    series spreads over as many window partitions as it has hours.
    """
    keys = list(keys)
    df = points.withColumn("_chunk", F.floor(F.unix_millis("ts") / chunk_ms))
    local = df.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy("ts", "value")) - 1
    )
    counts = df.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    return local.join(offsets, on=[*keys, "_chunk"]).withColumn(
        "seq", F.col("_local") + F.col("_offset")
    ).drop("_chunk", "_local", "_offset")


def write_payloads(points: DataFrame, batch_size: int = 20, keys: Sequence[str] = SERIES) -> DataFrame:
    """One row per batch of at most ``batch_size`` points of a series, in
    (ts, value) order; only a series' last batch may be short.

    ``payload`` is a JSON array of ``{timestamp (epoch ms), metric, value,
    tags}`` objects in batch order.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be above 0")
    by_key = "series_key" in keys
    tags = tags_of_key(F.col("series_key")) if by_key else F.col("tags")
    own = points.select(*keys, *([] if by_key else ["tags"]), "ts", "value")
    numbered = number_points(own, keys).withColumn("batch", F.floor(F.col("seq") / batch_size).cast("int"))
    grouped = numbered.groupBy(*keys, "batch").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("seq"), F.unix_millis("ts").alias("t"), F.col("value").alias("v")
        ))).alias("_pts"),
        *([] if by_key else [F.first("tags").alias("tags")]),
    ).withColumn("tags", tags)
    objects = F.transform(
        "_pts",
        lambda p: F.struct(
            p["t"].alias("timestamp"), F.col("metric").alias("metric"), p["v"].alias("value"), F.col("tags").alias("tags")
        ),
    )
    return grouped.select(
        *keys, "batch",
        F.size("_pts").cast("int").alias("n_points"),
        F.timestamp_millis(F.element_at("_pts", 1)["t"]).alias("first_ts"),
        F.timestamp_millis(F.element_at("_pts", -1)["t"]).alias("last_ts"),
        F.to_json(objects).alias("payload"),
    )


def series_json(points: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One JSON object per series: metric, tags and dps (epoch ms as text to
    value), after averaging points that share a timestamp."""
    unique = resolve_duplicates(points, keys)
    grouped = unique.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.unix_millis("ts").alias("t"), F.col("value").alias("v")))).alias("_pts"),
        F.first("tags").alias("tags"),
    )
    dps = F.map_from_arrays(
        F.transform("_pts", lambda p: p["t"].cast("string")), F.transform("_pts", lambda p: p["v"])
    )
    return grouped.select(
        *keys,
        F.size("_pts").cast("int").alias("n_points"),
        F.timestamp_millis(F.element_at("_pts", 1)["t"]).alias("first_ts"),
        F.timestamp_millis(F.element_at("_pts", -1)["t"]).alias("last_ts"),
        F.to_json(F.struct(F.col("metric"), F.col("tags"), dps.alias("dps"))).alias("json"),
    )


def write_json_lines(series: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ``json`` column as text files, one series per line."""
    series.select("json").write.mode(mode).text(path)
