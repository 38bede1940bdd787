"""Deal documents into shards that all have the same mixture of sources.

Every source is shuffled by a seeded hash and its rows ranked.  A row's rank
divided by the size of its source is its place between 0 and 1.  Sorted by
that place, all sources run evenly through the whole order, and cutting it
into equal parts gives every shard its share of each.

Ranks come from sums per slice of the order, so that no task sorts a whole
source or the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.ranking import slice_of, slice_starts, slices_for
from tidemark.llm.tables import documents

SHARDS = 24


def _numbered(df: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """``df`` with ``_rank``: from 0 in each group, by ``slice`` and then
    ``order``.  No column of ``group`` is NULL, so that the join and the
    numbering share one shuffle."""
    starts = slice_starts(df, group, F.lit(1))
    starts = starts.toDF(*(f"_{c}" for c in starts.columns))
    here = [F.col(column) == F.col(f"_{column}") for column in [*group, "slice"]]
    within = Window.partitionBy(*group, "slice").orderBy(*order)
    return df.join(starts, here).withColumn("_rank", F.col("_before") + F.row_number().over(within) - 1).drop(*starts.columns)


def stratified_shards(
    docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", stratum: str = "source", seed: int = 0
) -> DataFrame:
    """``docs`` with their ``shard``, from 0, and ``slot`` in it, from 0 without
    gaps.

    Shards differ by one row at most, in total.  NULL is a stratum of its own.
    Rows that repeat an id are dealt like any others, in the order of a hash of
    their columns, so that a task that runs again deals them alike.  An empty table stays
    empty.  Columns of ``docs`` with these two names are replaced.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    named = F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("stratum")
    sizes = docs.groupBy(named).agg(F.count("*").alias("n"))
    rows = docs.count()
    slices = slices_for(rows)
    keyed = docs.select(
        F.struct(*names).alias("row"),
        named,
        F.xxhash64(F.col(id_column), F.lit(seed)).alias("key"),
        F.col(id_column).alias("id"),
        F.xxhash64(*(c for c, kind in docs.select(*names).dtypes if "map<" not in kind)).alias("tie"),
    ).withColumn("slice", slice_of(F.col("key"), slices))
    ranked = _numbered(keyed, ["stratum"], [F.col("key"), F.col("id"), F.col("tie")])
    placed = ranked.join(sizes.toDF("of", "n"), F.col("stratum") == F.col("of")).select(
        "row", "stratum", "key", ((F.col("_rank") + 0.5) / F.col("n")).alias("place")
    ).withColumn("slice", F.floor(F.col("place") * slices).cast("long"))
    position = _numbered(placed, [], [F.col("place"), F.col("key"), F.col("stratum")])
    shard = F.floor(F.col("_rank") * shards / F.lit(max(rows, 1))).cast("int")
    first = F.ceil(shard * F.lit(max(rows, 1)) / F.lit(shards))
    return position.select("row.*", shard.alias("shard"), (F.col("_rank") - first).cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum; a NULL
    text counts as empty."""
    text = F.col("text").cast("binary")
    docs = documents(spark, data_dir).select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"),
    )
    return stratified_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
