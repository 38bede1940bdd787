"""Series-query jobs: one metric filtered by tags and time, aggregated across
series per tag group, returned as lists, merged, as rates, or as several
sub-queries with a summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.aggregate import merge_series
from tidemark.operators.query import (
    SubQuery,
    as_lists,
    epoch_output as epoch_output_op,
    query_summary as query_summary_op,
    run_subqueries,
    run_subquery,
    values_only as values_only_op,
)
from tidemark.operators.series import rate
from tidemark.plans.tables import points

UTC = dt.timezone.utc
CPU_QUERY = SubQuery("sys.cpu.user", {"dc": "ams1", "env": "prod"}, "sum")
CPU_START, CPU_END = dt.datetime(2024, 3, 4, tzinfo=UTC), dt.datetime(2024, 3, 5, tzinfo=UTC)


def series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU user time of ams1 prod hosts over one day, summed per group,
    as time-ordered lists."""
    long = run_subquery(points(spark, data_dir, CPU_QUERY.metric, CPU_START, CPU_END), CPU_QUERY, CPU_START, CPU_END)
    return as_lists(long)


def values_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series query's values without timestamps."""
    return values_only_op(series_query(spark, data_dir))


def epoch_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series query with epoch-millisecond timestamps."""
    return epoch_output_op(series_query(spark, data_dir))


def series_query_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes in and out of edge-gw-01 over one day merged into one series."""
    start, end = dt.datetime(2024, 3, 12, tzinfo=UTC), dt.datetime(2024, 3, 13, tzinfo=UTC)
    queries = [
        SubQuery("sys.net.bytes_in", {"host": "edge-gw-01"}, "sum"),
        SubQuery("sys.net.bytes_out", {"host": "edge-gw-01"}, "sum"),
    ]
    pts = points(spark, data_dir, [q.metric for q in queries], start, end)
    return merge_series(run_subqueries(pts, queries, start, end))


def series_query_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound byte rates summed per data center at each timestamp."""
    start, end = dt.datetime(2024, 3, 5, tzinfo=UTC), dt.datetime(2024, 3, 8, tzinfo=UTC)
    q = SubQuery("sys.net.bytes_in", {"dc": "*"}, "sum", rate=True)
    long = run_subquery(points(spark, data_dir, q.metric, start, end), q, start, end)
    return long.select(F.get_json_object("group_key", "$.dc").alias("dc"), "ts", "value")


SEVERAL = [
    SubQuery("sys.cpu.user", {"host": "edge-gw-01"}, "sum"),
    SubQuery("sys.cpu.user", {"host": "edge-gw-01"}, "max"),
    SubQuery("sys.mem.used", {"host": "edge-gw-01"}, "avg"),
]
SEVERAL_START = dt.datetime(2024, 3, 20, tzinfo=UTC)
SEVERAL_END = dt.datetime(2024, 3, 21, tzinfo=UTC)


def several_subqueries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three sub-queries over one day of edge-gw-01, results tagged by index."""
    pts = points(spark, data_dir, sorted({q.metric for q in SEVERAL}), SEVERAL_START, SEVERAL_END)
    return run_subqueries(pts, SEVERAL, SEVERAL_START, SEVERAL_END)


def query_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and series in and out of each of the three sub-queries."""
    pts = points(spark, data_dir, sorted({q.metric for q in SEVERAL}), SEVERAL_START, SEVERAL_END)
    return query_summary_op(pts, SEVERAL, SEVERAL_START, SEVERAL_END)
