"""Session-level helpers: the shared work folder for written tables."""

from __future__ import annotations

import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    This is ``spark.checkpoint.dir`` when the session names one.  Otherwise the
    warehouse folder is used and registered as the checkpoint folder, so
    ``DataFrame.checkpoint`` and written tables land in the same shared place.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tidemark"
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one written table."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, for
    results that several later steps read."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def spread_scan(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan to as many tasks as the session setting
    ``spark.tidemark.scan.partitions`` names; unset, the scan stays as it is.

    A file with one row group is read by one task, which would then parse all
    rows alone.  Set this for such inputs only: it shuffles the whole table.
    """
    partitions = df.sparkSession.conf.get("spark.tidemark.scan.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


_COLUMNS: dict = {}


def session_columns(name: str, build):
    """Column expressions built once per Spark context and reused.

    Building a large expression makes many calls into the JVM; expressions
    that only refer to columns by name do not depend on a DataFrame, so a
    job reuses them instead of rebuilding them for every query.
    """
    sc = SparkContext._active_spark_context
    key = (sc.applicationId, sc.startTime, name) if sc is not None else (None, None, name)
    if key not in _COLUMNS:
        _COLUMNS[key] = build()
    return _COLUMNS[key]
