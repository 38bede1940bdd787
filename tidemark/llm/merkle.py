"""A Merkle manifest of a table: one root digest for all rows, and for every
row the proof that ties it to the root.

Rows are the leaves.  Within a group (a source, say) they are sorted, and every
FANOUT neighbours are hashed into a node, level by level, until one is left;
the groups' roots form a tree of the same kind.

Leaves are dealt into blocks that are whole subtrees, and each block is hashed
by itself.  Above them the blocks run a butterfly exchange: in every round,
blocks that stand at the same place in neighbouring subtrees swap the roots of
these, up to FANOUT at a time, and each hashes the common ancestor anew.  After the last
round each block knows its whole way to the root, without a pass back down, and
no task ever holds a whole level of the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tables import saved

FANOUT = 16
#: Levels of the subtree that one block holds.
BLOCK_LEVELS = 3
#: A step of a proof: the digests before and after the node in its run.
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of some values, in hex.  Each counts as its length in UTF-8
    bytes, a colon and its text, or as a dash if NULL, so that different rows
    never give the same input."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof.  It equals the
    manifest's root only if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _hash(nodes: Sequence[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def subtree(leaves: list[str], size: int, height: int) -> list[list[str]]:
    """The levels above the leaves of a block, these included: up to a single
    node if the tree has no other block, else all ``height`` levels."""
    levels = [leaves]
    while len(levels[-1]) > 1 if size <= FANOUT**height else len(levels) <= height:
        below = levels[-1]
        levels.append([_hash(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def _steps(levels: list[list[str]], leaf: int) -> list[dict[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        run = leaf - leaf % FANOUT
        steps.append({"before": "".join(nodes[run:leaf]), "after": "".join(nodes[leaf + 1:run + FANOUT])})
        leaf //= FANOUT
    return steps


def _placed(leaves: DataFrame, height: int) -> DataFrame:
    """``leaves`` (tree, key, digest, ...) with the ``block`` of their tree, their
    ``place`` in it and the ``size`` of the tree.

    The sorted rows are numbered task by task, and the counts of the earlier
    tasks, one row per tree and task, give each its start.
    """
    order = ["tree", "key", "digest"]
    # Saved first: finding the ranges reads the leaves once more.
    rows = saved(saved(leaves).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    rows = rows.withColumn("task", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "task", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size")
    )
    number = F.col("at") - F.col("first") + F.col("before")
    return (
        rows.join(starts, ["tree", "task"])
        .withColumn("block", F.floor(number / FANOUT**height)).withColumn("place", number % FANOUT**height)
        .drop("at", "task", "first", "before")
    )


def _block_roots(placed: DataFrame, height: int) -> DataFrame:
    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        top = subtree(block["digest"].to_pylist(), block["size"][0].as_py(), height)[-1][0]
        return pa.table({"tree": block["tree"][:1], "block": block["block"][:1], "size": block["size"][:1], "node": [top]})

    light = placed.select("tree", "block", "place", "size", "digest")
    return light.groupBy("tree", "block").applyInArrow(root, "tree string, block long, size long, node string")


def _exchanged(blocks: DataFrame, height: int) -> DataFrame:
    """``blocks`` (tree, block, size, node) with the tree's root as ``node``
    and the ``steps`` from the block's own root up to it."""
    blocks = saved(
        blocks.withColumn("blocks", F.ceil(F.col("size") / FANOUT**height)).withColumn("steps", F.array().cast(STEPS))
    )
    most = blocks.agg(F.max("blocks")).first()[0] or 1
    span = 1
    while span < most:
        # ``subtree``: blocks whose node is the same; ``seat``: the place in it.
        seated = (
            blocks.withColumn("subtree", F.floor(F.col("block") / span)).withColumn("seat", F.col("block") % span)
            .withColumn("group", F.floor(F.col("subtree") / FANOUT))
        )
        # The last subtree may have fewer seats; these also serve the empty ones.
        seats = F.least(F.lit(span), F.col("blocks") - F.col("subtree") * span)
        runs = (
            seated.where(F.col("blocks") > span)
            .select("tree", "group", F.explode(F.sequence("seat", F.lit(span - 1), seats)).alias("seat"), F.struct("subtree", "node").alias("sent"))
            .groupBy("tree", "group", "seat").agg(F.array_sort(F.collect_list("sent")).alias("run"))
        )

        def sent(side) -> Column:
            return F.array_join(F.filter("run", lambda x: side(x["subtree"]))["node"], "")

        step = F.struct(sent(lambda x: x < F.col("subtree")).alias("before"), sent(lambda x: x > F.col("subtree")).alias("after"))
        met = F.col("run").isNotNull()
        blocks = saved(seated.join(runs, ["tree", "group", "seat"], "left").select(
            "tree", "block", "size", "blocks",
            F.when(met, F.sha2(F.array_join("run.node", ""), 256)).otherwise(F.col("node")).alias("node"),
            F.when(met, F.concat("steps", F.array(step))).otherwise(F.col("steps")).alias("steps"),
        ))
        span *= FANOUT
    return blocks


def _proofs(placed: DataFrame, blocks: DataFrame, height: int) -> DataFrame:
    """Each row of ``placed`` with its proof: the steps inside its block, then
    those of the block (tree, block, steps, subroot, root)."""
    kept = [f for f in placed.schema.fields if f.name in ("tree", "row")]
    added = T._parse_datatype_string(f"subroot string, root string, proof {STEPS}").fields
    steps_type = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def prove(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        levels = subtree(leaves["digest"].to_pylist(), leaves["size"][0].as_py(), height)
        above = block["steps"][0].as_py()
        return pa.table(
            [leaves[f.name] for f in kept]
            + [pa.array(block[name].to_pylist() * len(leaves), pa.string()) for name in ("subroot", "root")]
            + [pa.array([_steps(levels, i) + above for i in range(len(leaves))], steps_type)],
            names=[f.name for f in (*kept, *added)],
        )

    keys = ["tree", "block"]
    return placed.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(prove, T.StructType(kept + added))


def merkle_proofs(leaves: DataFrame, digest: str = "leaf", group: str = "source", order: str = "doc_id", height: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with ``subroot`` (of their group), ``root`` (of all) and
    ``proof``, which ``folded`` turns into the root again.

    Groups are sorted by the bytes of their name and leaves by ``order``, NULL
    first; leaves that tie are sorted by digest.  NULL is a group of its own.
    Repeated rows are leaves of their own.  A tree of one leaf has that leaf as
    its root.  An empty table stays empty.  Columns of ``leaves`` with the new
    names are replaced.  ``digest`` must not be NULL; see ``row_digest``.
    ``height`` is the number of levels that one task hashes at once.
    """
    names = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    placed = saved(_placed(leaves.select(
        F.struct(*names).alias("row"), tree.alias("tree"), F.col(order).alias("key"), F.col(digest).alias("digest")
    ), height))
    blocks = _exchanged(_block_roots(placed, height), height)

    roots = blocks.where("block = 0").select(F.struct("tree").alias("row"), F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("node").alias("digest"))
    groups = saved(_placed(roots, height))
    upper = _exchanged(_block_roots(groups, height), height).select("tree", "block", "steps", F.lit("").alias("subroot"), F.col("node").alias("root"))
    above = _proofs(groups, upper, height).select("row.tree", "root", F.col("proof").alias("rest"))

    ways = blocks.join(above, "tree").select("tree", "block", F.concat("steps", "rest").alias("steps"), F.col("node").alias("subroot"), "root")
    return _proofs(placed, ways, height).select("row.*", "subroot", "root", "proof")


def manifest(docs: DataFrame) -> DataFrame:
    """The Merkle manifest of a table of documents: ``doc_id``, ``source``,
    ``leaf``, ``subroot``, ``root`` and ``proof`` of every row."""
    leaf = row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text")))
    return merkle_proofs(docs.select("doc_id", "source", leaf.alias("leaf")))
