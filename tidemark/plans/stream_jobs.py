"""Jobs that work the points table off as a stream, in the order in which its
points arrived."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import new_table_path
from tidemark.plans.tables import table_path
from tidemark.streaming import downsample, ingest

SLICES = 8
#: Micro-batches into which a landing folder is divided, about.
BATCHES = 4


def land_points(spark: SparkSession, data_dir: str, slices: int = SLICES) -> tuple[str, int]:
    """Write the points to a fresh landing folder, one slice of arrival times
    after another; returns the folder and the files to take per micro-batch.

    A slice is written by as many tasks as its part of the table is read by.
    The file source takes files by age, so batches follow the slices.  Points
    without an arrival time come first.
    """
    landing = new_table_path(spark, "landing")
    raw = spark.read.parquet(table_path(data_dir, "points"))
    arrival = F.col("received_at")
    cuts = raw.select(F.unix_micros(arrival).alias("us")).approxQuantile("us", [i / slices for i in range(1, slices)], 0.001)
    bounds = [F.timestamp_micros(F.lit(cut)) for cut in sorted({int(cut) for cut in cuts})]
    for low, high in zip([None, *bounds], [*bounds, None], strict=True):
        after = F.lit(True) if low is None else arrival >= low
        before = F.lit(True) if high is None else arrival < high
        own = after & before if low is not None else before | arrival.isNull()
        raw.where(own).write.mode("append").parquet(landing)
    return landing, math.ceil(len(spark.read.parquet(landing).inputFiles()) / BATCHES)


def ingest_points_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the points into a store and a quarantine; returns what the store
    holds then."""
    landing, files = land_points(spark, data_dir)
    base = new_table_path(spark, "stream-ingest")
    for query in ingest.start_ingest(spark, landing, f"{base}/store", f"{base}/quarantine", f"{base}/checkpoint", files):
        query.awaitTermination()
    return ingest.stored_points(spark, f"{base}/store")


def streaming_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one-minute maxima, late points included, and return them."""
    landing, files = land_points(spark, data_dir)
    base = new_table_path(spark, "stream-maxima")
    downsample.start_rolling_maxima(spark, landing, f"{base}/out", f"{base}/checkpoint", files_per_batch=files).awaitTermination()
    return downsample.rolling_maxima(spark, f"{base}/out")


def streaming_downsample_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one-minute maxima that are final once points may be ten minutes
    late; returns the final ones.  Points dated ahead go to a table of their own."""
    landing, files = land_points(spark, data_dir)
    base = new_table_path(spark, "stream-final")
    for start, name in ((downsample.start_final_maxima, "out"), (downsample.start_points_ahead, "ahead")):
        start(spark, landing, f"{base}/{name}", f"{base}/checkpoint-{name}", files_per_batch=files).awaitTermination()
    return downsample.final_maxima(spark, f"{base}/out")
