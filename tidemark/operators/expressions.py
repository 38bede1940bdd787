"""Formulas over several metrics: operand alignment, operand filling,
evaluation, several outputs, collapsing and output metadata.

Operands are named by the caller.  Each operand is a DataFrame of
``(group_key, ts, value)``; operands group by the same tag keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.context import kept
from tidemark.functions.buckets import buckets_between
from tidemark.functions.tags import tag_predicate
from tidemark.functions.timerange import resolve_bound
from tidemark.operators.aggregate import with_group_key
from tidemark.operators.downsample import downsample, fill_value
from tidemark.operators.filters import time_range

Formula = Callable[[Mapping[str, Column]], Column]


def safe_div(x: Column, y: Column) -> Column:
    """x / y with NULL for a zero divisor (NaN still propagates)."""
    return F.try_divide(x, y)


def align(operands: Mapping[str, DataFrame], keys: Sequence[str] = ("group_key",), ts: str = "ts") -> DataFrame:
    """Full outer alignment of operands on (keys, ts).

    One row per (keys, ts) where at least one operand has a value; one
    column per operand, NULL where that operand has none.  Written as a
    union and a single aggregation: one shuffle for any number of operands.
    """
    names = list(operands)
    parts = [
        df.select(*keys, ts, F.lit(name).alias("_operand"), F.col("value").alias("_v"))
        for name, df in operands.items()
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return align_stacked(stacked, names, keys, ts)


def align_stacked(stacked: DataFrame, names: Sequence[str], keys: Sequence[str] = ("group_key",),
                  ts: str = "ts") -> DataFrame:
    """Alignment of operand rows already in one frame: ``_operand`` names
    the operand of a row and ``_v`` holds its value."""
    keys = list(keys)
    # A struct keeps a NaN operand value distinct from "absent".
    cols = [F.max(F.when(F.col("_operand") == name, F.struct(F.col("_v").alias("v")))).alias(name) for name in names]
    return stacked.groupBy(*keys, ts).agg(*cols).select(*keys, ts, *[F.col(f"{n}.v").alias(n) for n in names])


@dataclass(frozen=True)
class Operand:
    """One metric of a formula, with a tag filter of its own."""

    metric: str
    tags: Mapping[str, object] = field(default_factory=dict)


def bucketed_operands(
    points: DataFrame,
    operands: Mapping[str, Operand],
    interval: str,
    downsampler: str = "avg",
    group_tags: Sequence[str] = (),
    start=None,
    end=None,
    policy="zero",
) -> DataFrame:
    """Operands side by side per group and bucket, every bucket present.

    Each series is downsampled, then an operand's series are added up per group.
    Filters don't group; ``group_tags`` do.  All groups get every bucket from the one
    of ``start`` to the one of ``end`` (by default, the first and last with a point),
    with the fill policy where an operand has no point.  The points are read once for
    all operands; the grid is built from the small table of their sums.
    """
    names = [
        F.when((F.col("metric") == o.metric) & tag_predicate(F.col("tags"), o.tags), F.lit(name)) for name, o in operands.items()
    ]
    rows = time_range(points, start, end).select("*", F.explode(F.array_compact(F.array(*names))).alias("_operand"))
    down = downsample(rows, interval, downsampler, keys=("_operand", "metric", "series_key"))
    sums = kept(with_group_key(down, group_tags).groupBy("_operand", "group_key", F.col("bucket").alias("ts")).agg(F.sum("value").alias("_v")))
    seen = sums.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).first()
    first = F.lit(seen.first if start is None else resolve_bound(start)).cast("timestamp")
    last = F.lit(seen.last if end is None else resolve_bound(end)).cast("timestamp")
    grid = sums.select("group_key").distinct().select(
        "group_key", F.explode(buckets_between(first, last, interval)).alias("ts"),
        F.lit(None).cast("string").alias("_operand"), F.lit(None).cast("double").alias("_v"),
    )
    aligned = align_stacked(sums.unionByName(grid), list(operands))
    return aligned.select("group_key", "ts", *(F.coalesce(F.col(name), fill_value(policy)).alias(name) for name in operands))


def product(left: DataFrame, right: DataFrame, fanout: int) -> DataFrame:
    """Every pair of a row of ``left`` with a row of ``right``, as an
    equi-join: ``right`` rows are hashed to ``fanout`` slots and every
    ``left`` row is copied once per slot.  Use it with the smaller side as
    ``left``; no side is broadcast, so neither needs a size bound."""
    slots = F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("_slot")
    left_rep = left.select("*", slots)
    right_slot = right.withColumn("_slot", F.pmod(F.xxhash64(*right.columns), F.lit(fanout)).cast("int"))
    return left_rep.join(right_slot, on="_slot").drop("_slot")


def fill_operands(
    aligned: DataFrame,
    operands: Sequence[str],
    policy="nan",
    keys: Sequence[str] = ("group_key",),
    ts: str = "ts",
    fanout: int | None = None,
) -> DataFrame:
    """Complete aligned operands to the full grid of every group and every
    timestamp present anywhere, with the fill policy where an operand has
    no value; ``<operand>_filled`` marks substituted cells.  The aligned
    operands are kept once, as groups, times and values are all read from them."""
    spark, aligned = aligned.sparkSession, kept(aligned)
    if fanout is None:
        fanout = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = aligned.select(*keys).distinct()
    times = aligned.select(ts).distinct()
    grid = product(groups, times, max(1, fanout))
    full = grid.join(aligned, on=[*keys, ts], how="left")
    fill = fill_value(policy)
    out = [*keys, ts]
    for name in operands:
        missing = F.col(name).isNull()
        out.append(F.when(missing, fill).otherwise(F.col(name)).alias(name))
        out.append(missing.alias(f"{name}_filled"))
    return full.select(*out)


def evaluate(
    operands: DataFrame,
    formulas: Mapping[str, Formula | str],
    keys: Sequence[str] = ("group_key",),
    ts: str = "ts",
) -> DataFrame:
    """Evaluate named formulas over operand columns; one output per formula.

    A formula is a function from a mapping of operand Columns to a Column
    (use ``safe_div`` for division), or SQL expression text.  All formulas
    are computed in one projection, then unpivoted to
    ``(id, alias, keys, ts, value)`` with alias 'Expression <id>'.
    """
    cols = {c: F.col(c) for c in operands.columns}
    exprs = []
    for out_id, formula in formulas.items():
        col = F.expr(formula) if isinstance(formula, str) else formula(cols)
        exprs.append(col.cast("double").alias(f"_e_{out_id}"))
    wide = operands.select(*keys, ts, *exprs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(out_id).alias("id"), F.col(f"_e_{out_id}").alias("value")) for out_id in formulas
    ])).alias("_out")
    return wide.select(*keys, ts, stack).select(
        F.col("_out.id").alias("id"),
        F.concat(F.lit("Expression "), F.col("_out.id")).alias("alias"),
        *keys, ts,
        F.col("_out.value").alias("value"),
    )


def collapse(outputs: DataFrame, by: Sequence[str] = ("id",), ts: str = "ts", value: str = "value") -> DataFrame:
    """Add up the groups of each output at each timestamp.

    NULL if any group is NULL there, else NaN if any is NaN; ``n_series``
    is the number of groups summed.  One-group outputs keep their values.
    """
    v = F.col(value)
    return outputs.groupBy(*by, ts).agg(
        F.when(F.count(v) < F.count(F.lit(1)), F.lit(None).cast("double")).otherwise(F.sum(v)).alias(value),
        F.count(F.lit(1)).alias("n_series"),
    )


def output_metadata(outputs: DataFrame, by: str = "id", key: str = "group_key", ts: str = "ts") -> DataFrame:
    """Per output: number of distinct groups, their keys in order, and the
    number of distinct timestamps."""
    return outputs.groupBy(by).agg(
        F.count_distinct(key).alias("n_series"),
        F.array_sort(F.collect_set(key)).alias("group_keys"),
        F.count_distinct(ts).alias("n_times"),
    )
