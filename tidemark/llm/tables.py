"""Input tables and saved intermediate results of the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.context import shared_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as make it no column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder all executors
    share, so later reads neither repeat the work nor depend on an executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files that no table needs any more.

    Spark does so once the driver's JVM has collected what refers to them,
    which may take hours by itself while the executors' disks fill up.
    """
    spark.sparkContext._jvm.System.gc()
