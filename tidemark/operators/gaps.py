"""Stretches in which a series fell silent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.context import kept
from tidemark.operators.neighbours import with_neighbours
from tidemark.operators.series import SERIES
from tidemark.operators.sketches import percentiles


def reporting_gaps(points: DataFrame, factor: float = 3, keys: Sequence[str] = SERIES) -> DataFrame:
    """Intervals between neighbouring times that are more than ``factor`` times
    the series' usual interval, its median.

    Points that share a time count once.  The silence after the last point is
    no gap.  Times are compared in whole milliseconds, so an interval of exactly
    ``factor`` times the median never counts.
    """
    times = points.select(*keys, "ts", F.lit(0.0).alias("value")).distinct()
    millis = (F.unix_millis("ts") - F.unix_millis("prev_ts")).cast("double")
    intervals = kept(
        with_neighbours(times, keys, want_next=False).where(F.col("prev_ts").isNotNull())
        .select(*keys, F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), millis.alias("value"))
    )
    usual = percentiles(intervals, keys, {"usual": 0.5}).drop("n")
    return intervals.join(usual, list(keys)).where(F.col("value") > factor * F.col("usual")).select(
        *keys, "gap_start", "gap_end", (F.col("value") / 1000).alias("gap_seconds"), (F.col("usual") / 1000).alias("usual_seconds")
    )
