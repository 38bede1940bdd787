"""Jobs that evaluate formulas over several metrics.

The operands here are used and free memory of the hosts of two data centers
over one day, downsampled to hourly maxima and summed per (dc, host) group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.aggregate import aggregate_across
from tidemark.operators.downsample import downsample
from tidemark.operators.expressions import (
    Operand,
    align,
    align_stacked,
    bucketed_operands,
    collapse,
    evaluate,
    fill_operands,
    output_metadata,
    safe_div,
)
from tidemark.operators.filters import tag_filter, time_range
from tidemark.plans.tables import points

UTC = dt.timezone.utc
START, END = dt.datetime(2024, 3, 8, tzinfo=UTC), dt.datetime(2024, 3, 9, tzinfo=UTC)
MEMORY_FILTER = {"dc": "ams1|fra2", "host": "*"}
OPERANDS = ("a", "b")


def operand(pts: DataFrame, metric: str, start, end, filters, interval: str | None, down_agg: str = "max",
            agg: str = "sum") -> DataFrame:
    """One formula operand: filter, downsample per series (optional), then
    aggregate across series per group of the filtered tag keys."""
    sel = tag_filter(time_range(pts.where(F.col("metric") == metric), start, end), filters)
    if interval:
        sel = downsample(sel, interval, down_agg).withColumnRenamed("bucket", "ts")
    return aggregate_across(sel, agg, group_tags=list(filters), by=()).select("group_key", "ts", "value")


def aligned_operands(pts: DataFrame, metrics: dict[str, str], start, end, filters, interval: str | None,
                     down_agg: str = "max", agg: str = "sum") -> DataFrame:
    """Operands that share a time range, tag filter and downsampler, built
    in one pass and aligned: ``metrics`` maps operand name to metric.

    All operand metrics are read in one scan, downsampled and aggregated
    once with the metric in the key, and pivoted into one column per
    operand by the alignment's aggregation.
    """
    names = {m: n for n, m in metrics.items()}
    if len(names) != len(metrics):
        return align({n: operand(pts, m, start, end, filters, interval, down_agg, agg) for n, m in metrics.items()})
    sel = tag_filter(time_range(pts.where(F.col("metric").isin(list(names))), start, end), filters)
    if interval:
        sel = downsample(sel, interval, down_agg).withColumnRenamed("bucket", "ts")
    per_metric = aggregate_across(sel, agg, group_tags=list(filters), by=("metric",))
    operand_of = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("metric")]
    stacked = per_metric.select("group_key", "ts", operand_of.alias("_operand"), F.col("value").alias("_v"))
    return align_stacked(stacked, list(metrics))


def _memory_operands(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = points(spark, data_dir, ["sys.mem.used", "sys.mem.free"], START, END)
    return aligned_operands(pts, {"a": "sys.mem.used", "b": "sys.mem.free"}, START, END, MEMORY_FILTER, "1h")


def align_operands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used (a) and free (b) memory side by side per group and hour."""
    return _memory_operands(spark, data_dir)


def _filled(spark: SparkSession, data_dir: str, policy) -> DataFrame:
    return fill_operands(_memory_operands(spark, data_dir), OPERANDS, policy)


def fill_missing_operands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operands on the full grid of groups and hours, NaN where missing,
    with a flag per operand telling which values were filled in."""
    return _filled(spark, data_dir, "nan").select("group_key", "ts", "a", "b", "a_filled", "b_filled")


def metric_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, ratio and used share of memory, zero-filled, with NULL for a
    zero divisor."""
    grid = _filled(spark, data_dir, "zero")
    a, b = F.col("a"), F.col("b")
    return grid.select(
        "group_key", "ts",
        (a + b).alias("total"),
        safe_div(a, b).alias("ratio"),
        safe_div(a, a + b).alias("used_share"),
    )


def expression_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The formula a + b per group and hour (NaN where an operand is missing)."""
    grid = _filled(spark, data_dir, "nan")
    return evaluate(grid, {"e": lambda c: c["a"] + c["b"]})


def several_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three formulas over the same operands: total, ratio and diff."""
    grid = _filled(spark, data_dir, "nan")
    return evaluate(grid, {
        "total": lambda c: c["a"] + c["b"],
        "ratio": lambda c: safe_div(c["a"], c["b"]),
        "diff": lambda c: c["a"] - c["b"],
    })


def collapse_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each formula output added up across its groups per hour."""
    return collapse(several_expressions(spark, data_dir))


def series_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many groups each formula output holds, which, and over how many
    hours."""
    return output_metadata(several_expressions(spark, data_dir))


def sum_of_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes in plus bytes out of data center ams1, per exact timestamp over
    one day, collapsed to one series."""
    start, end = dt.datetime(2024, 3, 12, tzinfo=UTC), dt.datetime(2024, 3, 13, tzinfo=UTC)
    pts = points(spark, data_dir, ["sys.net.bytes_in", "sys.net.bytes_out"], start, end)
    filters = {"dc": "ams1"}
    ops = {"m1": "sys.net.bytes_in", "m2": "sys.net.bytes_out"}
    grid = fill_operands(aligned_operands(pts, ops, start, end, filters, None, agg="sum"), list(ops), "nan")
    summed = evaluate(grid, {"sum": lambda c: c["m1"] + c["m2"]})
    return collapse(summed).select("ts", "value")


def daily_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cache hit ratio per data center, zero-filled from the first to the
    last day with any hit or miss."""
    operands = {"hits": Operand("app.cache.hits", {"dc": "*"}), "misses": Operand("app.cache.misses", {"dc": "*"})}
    pts = points(spark, data_dir, [o.metric for o in operands.values()])
    daily = bucketed_operands(pts, operands, "1d", "sum", group_tags=["dc"])
    hits, total = F.col("hits"), F.col("hits") + F.col("misses")
    return daily.select(
        F.get_json_object("group_key", "$.dc").alias("dc"), F.col("ts").alias("day"), "hits", "misses", safe_div(hits, total).alias("ratio")
    )


def compare_site_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power drawn by production hosts in ams1 against all hosts in fra2 and
    iad3, hour by hour over four weeks."""
    start, end = dt.datetime(2024, 3, 1, tzinfo=UTC), dt.datetime(2024, 3, 29, tzinfo=UTC)
    metric = "power.draw.watts"
    operands = {"a": Operand(metric, {"dc": "ams1", "env": "prod"}), "b": Operand(metric, {"dc": "fra2|iad3"})}
    hourly = bucketed_operands(points(spark, data_dir, metric, start, end), operands, "1h", start=start, end=end)
    return hourly.select("ts", "a", "b", safe_div(F.col("a"), F.col("b")).alias("ratio"))
