"""Continuous ingest: raw points into the point store and the quarantine.

Two streaming queries read the same landing folder.  One appends the valid,
normalized points to the store (Parquet, partitioned by metric and day); the
other appends the rejected rows, with their reason, to the quarantine.  Both
use Spark's file sink, which records every committed micro-batch in the
sink's own log: a batch that is re-run after a failure or restart replaces
its uncommitted files instead of adding to them, and readers of the folder
see committed files only.  Nothing is dropped for lateness; the stream holds
no state besides the list of files it has read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources import store
from tidemark.sources.points import (
    POINT_COLUMNS,
    QUARANTINE_COLUMNS,
    RAW_POINT_SCHEMA,
    normalize_points,
    quarantined_points,
    validate_points,
)


#: Tasks, and so files, that a micro-batch has for one metric and day at most.
PIECES = 2


def read_point_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw points of the Parquet files in ``landing``, as a stream.

    ``files_per_batch`` bounds the files taken into one micro-batch, so a
    backlog is worked off in several batches instead of one huge one.
    """
    reader = spark.readStream.schema(RAW_POINT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def start_ingest(
    spark: SparkSession,
    landing: str,
    store_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the store and quarantine streams; returns both queries.

    ``checkpoint`` is a folder in shared storage; the two queries keep their
    progress in its ``store`` and ``quarantine`` sub-folders.  With
    ``available_now`` the streams process what has landed and stop;
    otherwise they poll every ``interval``.
    """
    checked = validate_points(read_point_stream(spark, landing, files_per_batch))
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    stored = (
        normalize_points(checked)
        .select(*[f.name for f in store.STORE_SCHEMA.fields])
        # Without this, every task of a batch would leave a file in nearly every partition.
        .repartition(*store.PARTITION_COLUMNS, F.pmod(F.xxhash64("series_key"), F.lit(PIECES)))
        .writeStream.format("parquet")
        .partitionBy(*store.PARTITION_COLUMNS)
        .option("checkpointLocation", f"{checkpoint}/store")
        .trigger(**trigger)
        .start(store_path)
    )
    rejected = (
        quarantined_points(checked)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(**trigger)
        .start(quarantine_path)
    )
    return stored, rejected


def stored_points(spark: SparkSession, store_path: str) -> DataFrame:
    """The committed content of a streamed store, in the point columns."""
    return store.read_store(spark, store_path).select(*POINT_COLUMNS)


def quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The committed content of a streamed quarantine."""
    return spark.read.parquet(quarantine_path).select(*QUARANTINE_COLUMNS)
