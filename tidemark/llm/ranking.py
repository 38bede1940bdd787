"""Running numbers over very large sorted tables, without one task that sorts
a whole group.

A group's rows are dealt into slices by their sort key, slice sums give every
slice its start, and only then is each slice sorted by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a slice holds on average.
SLICE_ROWS = 20_000


def slices_for(rows: int) -> int:
    """Slices into which so many rows are dealt."""
    return rows // SLICE_ROWS + 1


def slice_of(hashed: Column, slices: int) -> Column:
    """The slice of a 64-bit hash: equal ranges of the hash, in its order."""
    return F.floor((hashed / F.lit(2.0**64) + 0.5) * slices).cast("long")


def slice_starts(df: DataFrame, group: list[str], amount: Column) -> DataFrame:
    """(group, slice, before): the sum of ``amount`` over earlier slices of the
    group.  One row per slice is all that any task sorts here."""
    ahead = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*group, "slice").agg(F.sum(amount).alias("amount"))
    return sums.select(*group, "slice", F.coalesce(F.sum("amount").over(ahead), F.lit(0)).alias("before"), "amount")
