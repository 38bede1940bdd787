"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import free_shuffles, saved


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the smallest
    of them.  ``links`` holds (node, to)."""
    smallest = links.groupBy("node").agg(F.min("to").alias("smallest"))
    return links.join(smallest, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the component is
    the smallest node that can be reached.

    Alternates two steps until nothing changes: link the larger neighbours of
    each node to its smallest neighbour, then the smaller ones.  Both keep
    the components and shorten the paths, so the number of rounds grows with
    the logarithm of the longest path.  Every step is a grouped minimum (with
    partial sums in each task) and a join that may be split when a node is
    hot; no task holds all neighbours of a node.
    """
    links = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("to")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("to"))
        )
        larger = (
            _toward_smallest(both)
            .where("to > node")
            .select(F.col("to").alias("node"), F.least("node", "smallest").alias("to"))
            .distinct()
        )
        smaller = _toward_smallest(larger)
        links = saved(
            smaller.where("to != smallest").select(F.col("to").alias("a"), F.col("smallest").alias("b"))
            .unionByName(smaller.select(F.col("node").alias("a"), F.col("smallest").alias("b")))
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    free_shuffles(links.sparkSession)
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
