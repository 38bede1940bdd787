"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.context import spread_scan
from tidemark.sources.points import load_points, read_raw_points


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spread_scan(spark.read.parquet(table_path(data_dir, name)))


def raw_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_points(spark, table_path(data_dir, "points"))


def points(spark: SparkSession, data_dir: str, metrics=None, start=None, end=None, now=None) -> DataFrame:
    """Valid, normalized points of the collector table, optionally only
    some metrics and a time range."""
    return load_points(spark, table_path(data_dir, "points"), metrics, start, end, now)
