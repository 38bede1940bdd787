"""Turn a table of documents into a sharded training corpus.

Each stage takes (spark, docs, data_dir) and returns the documents that go on,
with the columns they came with; the last one adds ``shard`` and ``slot``.
``run`` writes what a stage returns as Parquet and reads it again for the next
one, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import new_table_path
from tidemark.llm.decontamination import without_contaminated
from tidemark.llm.language_id import PIECES_FILE, UNKNOWN, identify_languages, learn_languages
from tidemark.llm.mixing import mixed_documents
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.sharding import stratified_shards
from tidemark.llm.tables import benchmark, documents, free_name


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out texts without a letter and texts that no language explains
    better than all others together."""
    model = learn_languages(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    into = free_name(docs, "language")
    found = F.col(into)
    known = (found["name"] != UNKNOWN) & (found["score"] >= 0.5)
    return identify_languages(docs, model, into=into).where(known).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-equal texts, keep the one with the smallest id;
    of rows that repeat an id and its text, keep one.  If an id has several
    texts, each is judged by itself."""
    named = docs.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
        return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    row = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("row")
    once = named.dropDuplicates(["doc_id", "text"])
    copies = near_duplicate_groups(once.select(row, "text"), id_column="row").where("row != component_id")
    same = (F.col("doc_id") == F.col("row.doc_id")) & (F.xxhash64("text") == F.col("row.text"))
    return once.join(copies.select("row"), same, "left_anti").unionByName(docs.where("doc_id is null"))


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark."""
    return without_contaminated(docs, benchmark(spark, data_dir))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each source until its share of words is reached."""
    return mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents into shards of equal mixture."""
    return stratified_shards(docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_texts),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        path = new_table_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
