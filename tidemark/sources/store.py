"""The point store: Parquet partitioned by metric and UTC day.

Writes are range-partitioned on ``(metric, day, series_key, ts)``, so a hot
metric or day is split over many tasks instead of landing in one, and every
file holds whole runs of series in time order (tight row-group statistics
for ``ts`` and ``series_key``).  Reads prune on the partition columns: a
metric equality and a day range derived from the time range.

Upkeep (merging small files, merging updates, rollups) rewrites single
partitions: their new rows are written to a table of their own first, and only
then does Spark's dynamic overwrite put them in place of the old files.  All other
partitions keep their files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.context import kept, new_table_path
from tidemark.functions.epochs import utc_date
from tidemark.functions.tags import tag_predicate
from tidemark.functions.timerange import resolve_bound
from tidemark.operators.series import upsert

STORE_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("series_key", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("day", T.DateType()),
])

PARTITION_COLUMNS = ["metric", "day"]


@contextmanager
def _exact_timestamps(spark: SparkSession):
    """Write timestamps as microsecond INT64, so they round-trip exactly."""
    name = "spark.sql.parquet.outputTimestampType"
    previous = spark.conf.get(name, None)
    spark.conf.set(name, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def write_points(points: DataFrame, path: str, mode: str = "append", partitions: int | None = None) -> None:
    """Append (by default) points to the store at ``path``.

    ``partitions`` tasks write, by default as many as a shuffle has; without a
    fixed number, a small write with many folders would end up in one task.
    """
    with _exact_timestamps(points.sparkSession):
        _laid_out(points, partitions).write.mode(mode).partitionBy(*PARTITION_COLUMNS).parquet(path)


def _laid_out(points: DataFrame, partitions: int | None = None) -> DataFrame:
    keys = ["metric", "day", "series_key", "ts"]
    partitions = partitions or int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = points.select(*(f.name for f in STORE_SCHEMA.fields))
    return ordered.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)


def staged(df: DataFrame) -> DataFrame:
    """``df`` written to a fresh table in the shared folder and read back."""
    spark = df.sparkSession
    path = new_table_path(spark, "staged")
    with _exact_timestamps(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, by: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Put ``rows`` in place of the partitions of the table at ``path`` that
    they belong to; create the table if there is none.

    ``rows`` must hold everything that these partitions shall hold, and must
    have been ``staged``: it can't read the files it replaces, and if the job
    dies while Spark swaps them, the staged rows are still there.
    """
    with _exact_timestamps(rows.sparkSession):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder at ``path``, on any file system Spark knows."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def partition_files(spark: SparkSession, path: str) -> DataFrame:
    """Number and total size of the data files of every partition."""
    files = spark.read.schema(STORE_SCHEMA).parquet(path).select(
        *PARTITION_COLUMNS, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    ).distinct()
    return files.groupBy(*PARTITION_COLUMNS).agg(F.count("*").cast("int").alias("files"), F.sum("size").alias("bytes"))


def _checksums(points: DataFrame) -> DataFrame:
    """Per partition, a number that any added, lost or altered row changes."""
    tags = F.to_json(F.map_from_entries(F.sort_array(F.map_entries("tags"))))
    row = F.xxhash64(*(tags if c.name == "tags" else F.col(c.name) for c in STORE_SCHEMA.fields))
    return points.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("n"), F.sum(row.cast("decimal(38,0)")).alias("sum"))


def compact(spark: SparkSession, path: str, file_bytes: int = 128 << 20) -> None:
    """Merge the files of every partition that has more than it needs: one for
    each started ``file_bytes``.

    The merged rows are staged and compared with the stored ones, repeats
    and all columns included.  If they differ in any partition, the store stays as it
    is and an error is raised.  Nothing may be appended meanwhile.
    """
    needed = F.ceil(F.col("bytes") / file_bytes).cast("int")
    scattered = kept(partition_files(spark, path).where(F.col("files") > needed).select(*PARTITION_COLUMNS, needed.alias("pieces")))
    if scattered.isEmpty():
        return
    stored = spark.read.schema(STORE_SCHEMA).parquet(path).join(scattered, PARTITION_COLUMNS)
    # By hour too, since one series may fill most of a partition.
    piece = F.pmod(F.xxhash64("series_key", F.floor(F.unix_millis("ts") / 3_600_000)), "pieces")
    merged = staged(stored.withColumn("piece", piece))
    before, after = _checksums(stored), _checksums(merged)
    same = before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    if not same:
        raise RuntimeError(f"merged rows differ from those stored in {path}; the store is unchanged")
    order = [*PARTITION_COLUMNS, "piece"]
    laid_out = merged.repartition(*order).sortWithinPartitions(*order, "series_key", "ts").drop("piece", "pieces")
    replace_partitions(laid_out, path)


def stored_partitions(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """All stored points of the partitions that ``rows`` fall into.

    The days go into the scan as a list, so only their folders are read; there
    are a few hundred a year at most.
    """
    touched = kept(rows.select(*PARTITION_COLUMNS).distinct())
    days = [r.day for r in touched.select("day").distinct().collect()]
    stored = spark.read.schema(STORE_SCHEMA).parquet(path).where(F.col("day").isin(days))
    return stored.join(touched, PARTITION_COLUMNS, "left_semi")


def merge_points(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Merge points into the store at ``path``, which keeps one value per
    series and time; see ``upsert`` for the one that wins.

    Only the partitions of ``updates`` are read and rewritten.  Merging the
    same points again, or in pieces in any order, gives the same rows.
    """
    points = updates.select(*(f.name for f in STORE_SCHEMA.fields))
    if table_exists(spark, path):
        points = staged(points)
        points = points.unionByName(stored_partitions(spark, path, points))
    merged = staged(upsert(points).withColumn("day", utc_date(F.col("ts"))))
    replace_partitions(_laid_out(merged), path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All stored points, with the point columns in their usual order."""
    df = spark.read.schema(STORE_SCHEMA).parquet(path)
    return df.select("metric", "ts", "value", "tags", "series_key", "day", "request_id", "received_at")


def scan(
    spark: SparkSession,
    path: str,
    metric: str | None = None,
    start=None,
    end=None,
    tags: Mapping[str, object] | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Stored points of one metric in ``[start, end]`` matching a tag filter.

    Only the partitions of that metric and of the days the range touches are
    listed and read; ``ts`` bounds are also pushed into the Parquet reader.
    """
    df = read_store(spark, path)
    if metric is not None:
        df = df.where(F.col("metric") == F.lit(metric))
    if start is not None:
        lo = resolve_bound(start, now)
        df = df.where((F.col("day") >= F.lit(lo.date())) & (F.col("ts") >= F.lit(lo)))
    if end is not None:
        hi = resolve_bound(end, now)
        df = df.where((F.col("day") <= F.lit(hi.date())) & (F.col("ts") <= F.lit(hi)))
    if tags:
        df = df.where(tag_predicate(F.col("tags"), tags))
    return df
