"""Aggregation of series whose timestamps differ, by linear interpolation.

Every series contributes at every output time of its group: its own value
where it has a point, else the straight line between its nearest earlier and
later points; never an extrapolation.  Each point opens a segment to the
next point of its series, and segments are cut at the borders of coarse time
slots, so a busy group spreads over many tasks.

Sums, averages and counts come from a sweep over time: a segment adds its slope and
offset where it begins and takes them away where it ends, and running sums give
the total at any time.  The work grows with the points.  Other aggregators need every
single contribution, so there every time meets all segments of its slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregators import aggregate_column
from tidemark.operators.neighbours import with_neighbours
from tidemark.operators.series import resolve_duplicates

SWEPT = ("sum", "avg", "count")


def _segments(points: DataFrame, group: Sequence[str], slot_ms: int) -> DataFrame:
    """One row per segment and slot it touches, covering [t0, t1) or, for the
    last point of a series (t1 NULL), just t0."""
    series = [*group, "metric", "series_key"]
    unique = resolve_duplicates(points, series).drop("tags")
    last_ms = F.coalesce(F.col("t1") - 1, F.col("t0"))
    return with_neighbours(unique, series, want_next=True).select(
        *group,
        F.unix_millis("ts").alias("t0"), F.col("value").alias("v0"),
        F.unix_millis("next_ts").alias("t1"), F.col("next_value").alias("v1"),
    ).withColumn("_slot", F.explode(F.sequence(F.floor(F.col("t0") / slot_ms), F.floor(last_ms / slot_ms))))


def _swept(segments: DataFrame, group: Sequence[str], slot_ms: int) -> DataFrame:
    """Sum and number of contributions at every time with a point.

    Times count from the start of the slot and sums start anew in each, so
    rounding errors don't build up.  A value some 10**12 times larger than the others
    of its slot would still blur these.
    """
    begin = F.col("_slot") * slot_ms
    slope = (F.col("v1") - F.col("v0")) / (F.col("t1") - F.col("t0"))
    offset = F.col("v0") - slope * (F.col("t0") - begin)
    enters = F.greatest("t0", begin)

    def change(t: Column, sign: int, real: Column) -> Column:
        return F.struct(
            t.alias("t"), (slope * sign).alias("slope"), (offset * sign).alias("offset"), F.lit(sign).alias("open"),
            F.lit(0.0).alias("alone"), F.lit(0).alias("single"), real.alias("real"),
        )

    nothing = F.lit(0.0)
    last = F.struct(
        F.col("t0").alias("t"), nothing.alias("slope"), nothing.alias("offset"), F.lit(0).alias("open"),
        F.col("v0").alias("alone"), F.lit(1).alias("single"), F.lit(True).alias("real"),
    )
    runs = F.array(change(enters, 1, enters == F.col("t0")))
    ends = F.when(F.col("t1") < begin + slot_ms, F.array(change(F.col("t1"), -1, F.lit(False)))).otherwise(F.slice(runs, 1, 0))
    changes = segments.select(
        *group, "_slot", F.explode(F.when(F.col("t1").isNull(), F.array(last)).otherwise(F.concat(runs, ends))).alias("_c")
    ).select(*group, "_slot", "_c.*")
    sums = [F.sum(c).alias(c) for c in ("slope", "offset", "open", "alone", "single")]
    so_far = Window.partitionBy(*group, "_slot").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.groupBy(*group, "_slot", "t").agg(*sums, F.max("real").alias("real")).select(
        *group, "t", "alone", "single", "real", (F.col("t") - begin).alias("_since"),
        *(F.sum(c).over(so_far).alias(c) for c in ("slope", "offset", "open")),
    )
    line = F.when(F.col("open") > 0, F.col("slope") * F.col("_since") + F.col("offset")).otherwise(0.0)
    return running.where("real").select(
        *group, "t", (line + F.col("alone")).alias("_sum"), (F.col("open") + F.col("single")).alias("n_series")
    )


def contributions(segments: DataFrame, group: Sequence[str]) -> DataFrame:
    """(group, t, value) for every series that contributes at a time.  Segments
    and times meet in an equi-join on group and slot."""
    times = segments.select(*group, F.col("t0").alias("t"), F.col("_slot")).where(F.col("real")).distinct()
    inside = (F.col("t") == F.col("t0")) | ((F.col("t") > F.col("t0")) & (F.col("t") < F.col("t1")))
    part = (F.col("t") - F.col("t0")) / (F.col("t1") - F.col("t0"))
    between = F.col("v0") + (F.col("v1") - F.col("v0")) * part
    return times.join(segments, on=[*group, "_slot"]).where(inside).select(
        *group, "t", F.when(F.col("t") == F.col("t0"), F.col("v0")).otherwise(between).alias("value")
    )


def linear_aggregate(
    points: DataFrame,
    group: Sequence[str],
    aggregators: str | Sequence[str] = "sum",
    slot_ms: int = 3_600_000,
) -> DataFrame:
    """Every series' contributions at every time of its group, combined.

    ``points`` carry ``metric, series_key, tags, ts, value`` and the ``group``
    columns.  Returns ``(*group, ts, value, n_series)``, or one column per name
    if ``aggregators`` is a list; ``n_series`` counts the contributions.
    """
    group = list(group)
    names = [aggregators] if isinstance(aggregators, str) else list(aggregators)
    segments = _segments(points, group, slot_ms)
    if set(names) <= set(SWEPT):
        found = _swept(segments, group, slot_ms)
        columns = {"sum": F.col("_sum"), "avg": F.col("_sum") / F.col("n_series"), "count": F.col("n_series")}
    else:
        real = F.col("_slot") == F.floor(F.col("t0") / slot_ms)
        single = contributions(segments.withColumn("real", real), group)
        found = single.groupBy(*group, "t").agg(
            *(aggregate_column(name, ts="t").alias(f"_{name}") for name in names), F.count(F.lit(1)).alias("n_series")
        )
        columns = {name: F.col(f"_{name}") for name in names}
    out = ["value"] if isinstance(aggregators, str) else names
    return found.select(
        *group, F.timestamp_millis("t").alias("ts"), *(columns[n].alias(o) for n, o in zip(names, out, strict=True)), "n_series"
    )
