"""Stored rollups: per series, count, sum, minimum and maximum of every hour and
day, so that queries over long ranges needn't read raw points.

The table is partitioned by unit and UTC day.  Its rows can be merged, so a load of
points only touches the days it has points for, however late these come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.context import kept
from tidemark.functions.buckets import bucket_start
from tidemark.functions.epochs import utc_date
from tidemark.sources.store import replace_partitions, staged, table_exists

PARTITION_COLUMNS = ["unit", "day"]
KEYS = ["metric", "series_key", "bucket"]
ROLLUP_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("series_key", T.StringType()),
    T.StructField("bucket", T.TimestampType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("sum_value", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("day", T.DateType()),
])


def hourly(points: DataFrame) -> DataFrame:
    """Rollup of every series and hour; repeated points count each time."""
    return points.groupBy("metric", "series_key", bucket_start(F.col("ts"), "1h").alias("bucket")).agg(
        F.count("*").alias("n_points"), F.sum("value").alias("sum_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )


def merged(rollups: DataFrame) -> DataFrame:
    """One row per series and bucket from rollups of parts of its points."""
    return rollups.groupBy(*KEYS).agg(
        F.sum("n_points").alias("n_points"), F.sum("sum_value").alias("sum_value"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
    )


def add_points(spark: SparkSession, path: str, points: DataFrame) -> None:
    """Bring the rollups at ``path`` up to date with a load of points.

    Hours are merged with those stored, and the days they belong to are added up
    anew from all their hours.  Loads may come in any order and split; sums then
    agree but for rounding.  Every load must be added once only.
    """
    hours = kept(hourly(points))
    if table_exists(spark, path):
        # The days of one load: a few hundred a year at most.
        days = [r.day for r in hours.select(utc_date(F.col("bucket")).alias("day")).distinct().collect()]
        stored = read_rollups(spark, path).where((F.col("unit") == "hour") & F.col("day").isin(days))
        hours = merged(hours.unionByName(stored.select(*hours.columns)))
    hours = staged(hours.withColumn("day", utc_date(F.col("bucket"))))
    daily = merged(hours.withColumn("bucket", bucket_start(F.col("bucket"), "1d"))).withColumn("day", utc_date(F.col("bucket")))
    rows = hours.withColumn("unit", F.lit("hour")).unionByName(daily.withColumn("unit", F.lit("day")))
    order = [*PARTITION_COLUMNS, "metric", "series_key", "bucket"]
    replace_partitions(rows.repartitionByRange(*order).sortWithinPartitions(*order), path, PARTITION_COLUMNS)


def read_rollups(spark: SparkSession, path: str) -> DataFrame:
    """The stored rollups; filters on ``unit`` and ``day`` skip whole folders."""
    return spark.read.schema(ROLLUP_SCHEMA).parquet(path)
