"""Streaming one-minute maxima per series.

``start_rolling_maxima`` keeps every bucket up to date however late its
points arrive.  It holds no streaming state: each micro-batch is reduced to
partial aggregates per (series, bucket) (max and count, both mergeable) and
written to the folder ``batch_id=<n>`` of the output, replacing that folder
if the batch is re-run after a restart.  ``rolling_maxima`` merges the
partials on read, so the result equals one batch computation over all input
whatever the batch cuts.  ``compact_maxima`` folds the partials into one
table when the number of batches grows.

``start_final_maxima`` is the bounded-state variant: a watermark on the
point time lets Spark finalize a bucket once points later than the
allowance can no longer reach it, emit it once (append mode) and drop its
state; points arriving after that are dropped.  A point dated further ahead
of its arrival than the allowance would move the watermark past all points on
time, so it takes no part; ``start_points_ahead`` keeps such points in a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.buckets import bucket_start
from tidemark.sources.points import normalize_points, validate_points
from tidemark.streaming.ingest import read_point_stream

KEY = ["metric", "series_key", "bucket"]
OUTPUT = ["metric", "series_key", "bucket", "value", "n_points"]


def _valid(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    return normalize_points(validate_points(read_point_stream(spark, landing, files_per_batch)))


def partial_maxima(points: DataFrame, width: str = "1m") -> DataFrame:
    """Max and count per (series, bucket) of a set of points."""
    return points.groupBy("metric", "series_key", bucket_start(F.col("ts"), width).alias("bucket")).agg(
        F.max("value").alias("value"), F.count(F.lit(1)).alias("n_points")
    )


def start_rolling_maxima(
    spark: SparkSession,
    landing: str,
    out_path: str,
    checkpoint: str,
    width: str = "1m",
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Stream partial maxima of each micro-batch into ``out_path``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial_maxima(batch, width).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return (
        _valid(spark, landing, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """One row per (series, bucket): the max of the maxima and the sum of
    the counts.  Spark merges partially in every task before the shuffle."""
    return partials.groupBy(*KEY).agg(
        F.max("value").alias("value"), F.sum("n_points").cast("long").alias("n_points")
    ).select(*OUTPUT)


def rolling_maxima(spark: SparkSession, out_path: str) -> DataFrame:
    """Current maxima: every committed batch's partials merged."""
    return merge_partials(spark.read.parquet(out_path).select(*KEY, "value", "n_points"))


def compact_maxima(spark: SparkSession, out_path: str, compacted_path: str) -> DataFrame:
    """Write the merged maxima to ``compacted_path`` as one table; a stream
    can then continue into a fresh folder whose partials are merged with
    this table on read."""
    rolling_maxima(spark, out_path).write.mode("errorifexists").parquet(compacted_path)
    return spark.read.parquet(compacted_path)


def dated_ahead(allowance: str) -> Column:
    """Whether a point's time lies more than ``allowance`` after its arrival."""
    return F.coalesce(F.col("ts") > F.col("received_at") + F.expr(f"INTERVAL '{allowance}'"), F.lit(False))


def start_points_ahead(
    spark: SparkSession,
    landing: str,
    out_path: str,
    checkpoint: str,
    lateness: str = "10 minutes",
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Stream the points that ``start_final_maxima`` leaves out, because they
    are dated more than ``lateness`` after their arrival, into a table."""
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return (
        _valid(spark, landing, files_per_batch).where(dated_ahead(lateness))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(out_path)
    )


def start_final_maxima(
    spark: SparkSession,
    landing: str,
    out_path: str,
    checkpoint: str,
    lateness: str = "10 minutes",
    width: str = "1 minute",
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Stream finalized one-minute maxima: each bucket is written once, when
    the watermark (latest point time minus ``lateness``) passes its end.
    Points dated more than ``lateness`` after their arrival are left to
    ``start_points_ahead``."""
    points = _valid(spark, landing, files_per_batch).where(~dated_ahead(lateness)).withWatermark("ts", lateness)
    agg = points.groupBy("metric", "series_key", F.window("ts", width).alias("w")).agg(
        F.max("value").alias("value"), F.count(F.lit(1)).alias("n_points")
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return (
        agg.select("metric", "series_key", F.col("w.start").alias("bucket"), "value", "n_points")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(out_path)
    )


def final_maxima(spark: SparkSession, out_path: str) -> DataFrame:
    """The buckets finalized so far."""
    return spark.read.parquet(out_path).select(*OUTPUT)
