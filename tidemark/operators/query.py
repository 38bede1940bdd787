"""The series query: filter, optional rate, aggregate across series per tag
group, and shape the result (long rows, time-ordered lists, merged series,
several sub-queries, summaries)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.aggregators import NONE, aggregate_column
from tidemark.functions.tags import project_tags, series_key, tag_predicate
from tidemark.operators.filters import time_range
from tidemark.operators.series import rate as series_rate


@dataclass(frozen=True)
class SubQuery:
    """One sub-query: metric, tag filter, aggregator and optional rate.

    ``group_by`` defaults to the filtered tag keys.
    """

    metric: str
    tags: Mapping[str, object] = field(default_factory=dict)
    aggregator: str = "sum"
    rate: bool = False
    group_by: Sequence[str] | None = None

    def group_keys(self) -> list[str]:
        return list(self.tags) if self.group_by is None else list(self.group_by)


def tagged_points(points: DataFrame, queries: Sequence[SubQuery], start, end, now=None) -> DataFrame:
    """Points in range, once for every sub-query they match, with its
    ``query_index`` and the ``group_key`` they have there.  Reads ``points`` once."""
    wanted = []
    for i, q in enumerate(queries):
        key = F.col("series_key") if q.aggregator == NONE else series_key(project_tags(F.col("tags"), q.group_keys()))
        matches = (F.col("metric") == q.metric) & tag_predicate(F.col("tags"), q.tags)
        wanted.append(F.when(matches, F.struct(F.lit(i).alias("query_index"), key.alias("group_key"))))
    found = F.explode(F.array_compact(F.array(*wanted))).alias("_q")
    return time_range(points, start, end, now).select("*", found).select(*points.columns, "_q.*")


def _with_rates(tagged: DataFrame, queries: Sequence[SubQuery]) -> DataFrame:
    """Rates in place of values for the sub-queries that ask for them, taken
    per series inside the range, before aggregation."""
    columns = ["query_index", "metric", "group_key", "series_key", "ts", "value"]
    rated = [i for i, q in enumerate(queries) if q.rate]
    if not rated:
        return tagged.select(*columns)
    keys = ["query_index", "group_key", "metric", "series_key"]
    rates = series_rate(tagged.where(F.col("query_index").isin(rated)), keys).withColumnRenamed("rate", "value").select(*columns)
    if len(rated) == len(queries):
        return rates
    return tagged.where(~F.col("query_index").isin(rated)).select(*columns).unionByName(rates)


def run_subqueries(points: DataFrame, queries: Sequence[SubQuery], start, end, now=None) -> DataFrame:
    """All sub-queries over one range: ``(query_index, metric, group_key, ts,
    value)``; a series matched by two sub-queries appears under both.

    One aggregation serves all of them.  Each aggregator only sees the values
    of the sub-queries that use it.
    """
    rows = _with_rates(tagged_points(points, queries, start, end, now), queries)
    users: dict[str, list[int]] = {}
    for i, q in enumerate(queries):
        users.setdefault(q.aggregator, []).append(i)
    index = F.col("query_index")
    inputs = {name: F.when(index.isin(own), F.col("value")) for name, own in users.items()}
    rows = rows.select("*", *(column.alias(f"_in_{name}") for name, column in inputs.items()))
    found = rows.groupBy("query_index", "metric", "group_key", "ts").agg(
        *(aggregate_column(name, f"_in_{name}").cast("double").alias(f"_{name}") for name in users)
    )
    value = F.coalesce(*(F.when(index.isin(own), F.col(f"_{name}")) for name, own in users.items()))
    return found.select("query_index", "metric", "group_key", "ts", value.alias("value"))


def run_subquery(points: DataFrame, q: SubQuery, start, end, now: dt.datetime | None = None) -> DataFrame:
    """Long result ``(metric, group_key, ts, value)`` of one sub-query."""
    return run_subqueries(points, [q], start, end, now).drop("query_index")


def as_lists(long: DataFrame, keys: Sequence[str] = ("metric", "group_key")) -> DataFrame:
    """One row per group with parallel time-ordered ``timestamps`` and
    ``values`` lists and their length ``n_points``."""
    grouped = long.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("ts").alias("t"), F.col("value").alias("v")))).alias("_p")
    )
    return grouped.select(
        *keys,
        F.col("_p.t").alias("timestamps"),
        F.col("_p.v").alias("values"),
        F.size("_p").cast("int").alias("n_points"),
    )


def values_only(lists: DataFrame) -> DataFrame:
    """The lists result without timestamps."""
    return lists.drop("timestamps")


def epoch_output(lists: DataFrame) -> DataFrame:
    """The lists result with timestamps as integer epoch milliseconds."""
    return lists.withColumn("timestamps_ms", F.transform("timestamps", lambda t: F.unix_millis(t))).select(
        *[c for c in lists.columns if c not in ("timestamps", "values", "n_points")], "timestamps_ms", "values"
    )


def query_summary(points: DataFrame, queries: Sequence[SubQuery], start, end, now=None) -> DataFrame:
    """Per sub-query: matching points and series in, rows and groups out;
    zeros for one that matches nothing.

    Without rates, input and output are counted in one pass over the points;
    a rate has to be taken first to tell which points give one.
    """
    tagged = tagged_points(points, queries, start, end, now)
    series, cell = F.struct("metric", "series_key"), F.struct("group_key", "ts")
    into = [F.count("*").alias("points_in"), F.count_distinct(series).alias("series_in")]
    out = [F.count_distinct(cell).alias("points_out"), F.count_distinct("group_key").alias("groups_out")]
    if any(q.rate for q in queries):
        produced = _with_rates(tagged, queries).groupBy("query_index").agg(*out)
        counts = tagged.groupBy("query_index").agg(*into).join(produced, "query_index", "left")
    else:
        counts = tagged.groupBy("query_index").agg(*into, *out)
    listed = points.sparkSession.createDataFrame([(i, q.metric) for i, q in enumerate(queries)], "query_index int, metric string")
    numbers = ("points_in", "series_in", "points_out", "groups_out")
    return listed.join(counts, "query_index", "left").select(
        "query_index", "metric", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers)
    )
