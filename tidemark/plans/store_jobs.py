"""Ingest and store jobs: validate collector points into the partitioned
point store, keep a quarantine, read back by metric and time, and merge
points into a store that keeps one value per series and time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import kept, new_table_path
from tidemark.sources import rollups, store
from tidemark.plans.tables import raw_points
from tidemark.sources.points import (
    POINT_COLUMNS,
    QUARANTINE_COLUMNS,
    normalize_points,
    quarantined_points,
    valid_points,
    validate_points,
)

UTC = dt.timezone.utc


def ingest(spark: SparkSession, data_dir: str, store_path: str, quarantine_path: str) -> None:
    """Validate the raw points of ``data_dir`` and append the valid ones to
    the store at ``store_path`` (partitioned by metric and day) and the
    rejected ones, with their reason, to ``quarantine_path``."""
    checked = validate_points(raw_points(spark, data_dir))
    store.write_points(normalize_points(checked), store_path, mode="append")
    quarantined_points(checked).write.mode("append").parquet(quarantine_path)


def ingest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a fresh store and return everything it holds."""
    base = new_table_path(spark, "ingest")
    ingest(spark, data_dir, f"{base}/store", f"{base}/quarantine")
    return store.read_store(spark, f"{base}/store").select(*POINT_COLUMNS)


def quarantine_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw points with the first rule each breaks, written to a
    quarantine table and read back."""
    path = new_table_path(spark, "quarantine")
    quarantined_points(validate_points(raw_points(spark, data_dir))).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


def write_scan_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all valid points to a fresh store, then read idle CPU for two
    days back from only the partitions that hold them."""
    path = new_table_path(spark, "store")
    store.write_points(normalize_points(validate_points(raw_points(spark, data_dir))), path, mode="errorifexists")
    out = store.scan(spark, path, "sys.cpu.idle",
                     dt.datetime(2024, 3, 10, tzinfo=UTC), dt.datetime(2024, 3, 12, tzinfo=UTC))
    return out.select("metric", "series_key", "tags", "ts", "value")


def metric_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power draw of data center fra2 over a week, read from the store with
    partition pruning."""
    path = new_table_path(spark, "store")
    store.write_points(normalize_points(validate_points(raw_points(spark, data_dir))), path, mode="errorifexists")
    out = store.scan(spark, path, "power.draw.watts",
                     dt.datetime(2024, 3, 2, tzinfo=UTC), dt.datetime(2024, 3, 9, tzinfo=UTC), {"dc": "fra2"})
    return out.select("metric", "series_key", "tags", "ts", "value")


def arrivals(spark: SparkSession, data_dir: str, loads: int) -> list[DataFrame]:
    """The valid points as ``loads`` loads of about equal size, in the order in
    which they were received."""
    raw = raw_points(spark, data_dir)
    share = [i / loads for i in range(1, loads)]
    cuts = raw.select(F.unix_micros("received_at").alias("us")).approxQuantile("us", share, 0.01) if share else []
    borders = [None, *(F.timestamp_micros(F.lit(int(c))) for c in cuts), None]
    parts = []
    for first, end in zip(borders, borders[1:]):
        part = raw if first is None else raw.where(F.col("received_at") >= first)
        parts.append(valid_points(part if end is None else part.where(F.col("received_at") < end)))
    return parts


def upsert_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points merged load by load into a store that keeps one value per series
    and time, the latest received winning."""
    path = new_table_path(spark, "upsert")
    for load in arrivals(spark, data_dir, 2):
        store.merge_points(spark, path, load)
    return store.read_store(spark, path).select("metric", "series_key", "ts", "value", "tags", "request_id", "received_at")


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a store in several loads, merge the small files these leave in each
    partition, and describe every partition with its files before and after."""
    path = new_table_path(spark, "store")
    for load in arrivals(spark, data_dir, 3):
        store.write_points(load, path)
    before = kept(store.partition_files(spark, path).withColumnRenamed("files", "files_before"))
    store.compact(spark, path)
    after = store.partition_files(spark, path).withColumnRenamed("files", "files_after")
    content = store.read_store(spark, path).groupBy("metric", "day").agg(
        F.count("*").alias("n_points"), F.count_distinct("series_key").alias("n_series"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
    files = before.drop("bytes").join(after.drop("bytes"), ["metric", "day"])
    return content.join(files, ["metric", "day"])


def rollup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly and daily rollups of every series, kept up to date over two loads."""
    path = new_table_path(spark, "rollups")
    for load in arrivals(spark, data_dir, 2):
        rollups.add_points(spark, path, load)
    return rollups.read_rollups(spark, path).select(
        "metric", "series_key", "unit", "bucket", "n_points", "sum_value", "min_value", "max_value"
    )
