"""Mix sources to target weights.

Every document gets a random key, a hash of its id.  Within its source it has
a place in the order of these keys, and the mix takes documents in that order
until the source's budget of words is used up: whole passes over the source
first, then a part of one more.  Where that part ends follows from prefix
sums: sums per slice of the key range tell in which slice the budget runs
out, and only the rows of that one slice are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.ranking import slice_of, slice_starts, slices_for
from tidemark.llm.tables import documents, saved

WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Runs of characters between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sizes`` (source, source_size), one row per source, with the words the
    mix wants of each (``target``).

    Sources in code point order, NULL last, weigh ``weights`` in turn.
    Together they give ``share`` times all words, and each at most ``most``
    times its own; what a source can't give goes to the others by weight.
    With sources in order of size per weight, those before some place give
    all they can, and the rest share what is left.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
        .withColumn("most", most * F.col("source_size"))
        .withColumn("wanted", share * F.sum("source_size").over(all_rows))
        .withColumn(
            "per_weight",
            (F.col("wanted") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(rest),
        )
        # The first source whose limit isn't reached sets the level for all.
        .withColumn("level", F.max(F.when(F.col("per_weight") * F.col("weight") <= F.col("most"), F.col("per_weight"))).over(all_rows))
        .select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"))
    )


def mix_amounts(
    docs: DataFrame, id_column: str = "doc_id", weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """How many words the mix takes of every document: (id, size, source,
    source_size, target, taken).

    ``taken`` counts repeats, so it may exceed ``size``; the document at which
    a source's budget ends is taken in part.  The sum over a source is its
    target, rounded.  Rows with the same id, source and size are alike, and
    any of them may be the one that is taken in part.  Reruns agree.
    """
    key = F.xxhash64(F.col(id_column), F.lit(seed))
    rows = saved(docs.select(F.col(id_column).alias("id"), "source", key.alias("key"), word_count(F.col("text")).alias("size")))
    slices = slices_for(rows.count())
    rows = rows.withColumn("slice", slice_of(F.col("key"), slices))
    starts = saved(slice_starts(rows, ["source"], F.col("size")))
    targets = source_targets(starts.groupBy("source").agg(F.sum("amount").alias("source_size")), weights, share, most)
    budgets = targets.withColumn("budget", F.round("target").cast("long")).select(
        "*",
        F.expr("if(source_size > 0, budget div source_size, 0)").alias("passes"),
    ).withColumn("part", F.col("budget") - F.col("passes") * F.col("source_size"))
    plan = starts.withColumnRenamed("source", "of").join(budgets, F.col("of").eqNullSafe(F.col("source"))).select(
        "of", F.col("slice").alias("at"), "before", "amount", "source_size", "target", "passes", "part"
    )
    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    cut_here = (F.col("before") < F.col("part")) & (F.col("before") + F.col("amount") > F.col("part"))
    whole = placed.where(~cut_here).withColumn("more", F.when(F.col("before") < F.col("part"), F.col("size")).otherwise(0))
    so_far = Window.partitionBy("source").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = placed.where(cut_here).withColumn("ahead", F.col("before") + F.sum("size").over(so_far) - F.col("size")).withColumn(
        "more", F.greatest(F.lit(0), F.least("size", F.col("part") - F.col("ahead")))
    ).drop("ahead")
    return whole.unionByName(cut).select(
        F.col("id").alias(id_column), "size", "source", "source_size", "target",
        (F.col("passes") * F.col("size") + F.col("more")).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, whole, with
    all columns of ``docs``, whatever their names.

    A document taken in part is kept if that is half of it or more.  Rows with
    the same id and source are taken equally often.  A document without words
    has nothing to give and is left out.
    """
    times = (
        mix_amounts(docs, id_column, **options)
        .where("size > 0")
        .groupBy(F.col(id_column).alias("id"), "source")
        .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("times"))
        .where("times > 0")
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row")[id_column].eqNullSafe(F.col("id")) & F.col("row.source").eqNullSafe(F.col("source"))
    return rows.join(times, same).select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mix_amounts(documents(spark, data_dir))
