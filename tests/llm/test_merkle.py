"""Merkle manifests against a brute-force tree on small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and each leaf's siblings from the bottom up."""
    siblings = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for own, at in zip(siblings, places):
            run = at // 16 * 16
            own += [n for i, n in enumerate(nodes[run:run + 16], run) if i != at]
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> dict:
    """Subroot, root and siblings by leaf of (doc_id, source, leaf) rows."""
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row[2])
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {source: tree(groups[source]) for source in order}
    root, above = tree([trees[source][0] for source in order])
    return {
        (source, leaf): (trees[source][0], root, own + up)
        for source, up in zip(order, above)
        for leaf, own in zip(groups[source], trees[source][1])
    }


@pytest.mark.parametrize("height", [1, 3])
def test_proofs_match_a_tree_built_in_one_place(spark, height):
    """Made up for the test: sources of one row to several blocks, one of NULL,
    one with an empty name, rows without an id and with the same one."""
    sizes = {"a": 1, "b": 16, "é": 17, None: 300, "": 5, "big": 4400} | {f"s{i}": 2 for i in range(40)}
    rows = [(i * 7 % 4409, s, sha(f"{s}{i}")) for s, n in sizes.items() for i in range(n)]
    rows += [(None, "b", sha("x")), (None, "b", sha("y")), (7, "b", sha("z"))]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string").withColumn("root", F.lit("clash"))
    want = expected(rows)
    got = merkle.merkle_proofs(leaves, height=height).withColumn("again", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == len(rows)
    for r in got:
        subroot, root, siblings = want[(r.source, r.leaf)]
        assert (r.subroot, r.root, r.again) == (subroot, root, root)
        assert "".join(s.before + s.after for s in r.proof) == "".join(siblings)


def test_every_change_of_a_row_shows(spark):
    """Made up for the test: rows that differ in one value or in where it ends."""
    schema = "doc_id long, source string, lang string, n_chars long, text string, proof string"
    rows = [(1, "a", "en", 3, "abc", ""), (2, None, None, None, None, ""), (3, "a", "", 0, "", ""), (4, "a1:", "b", 1, "é", "")]
    found = {r.doc_id: r for r in merkle.manifest(spark.createDataFrame(rows, schema)).collect()}
    assert found[1].leaf == sha("1:1", "1:a", "2:en", "1:3", "3:abc")
    assert found[2].leaf == sha("1:2", "-", "-", "-", "-")
    assert found[4].leaf == sha("1:4", "3:a1:", "1:b", "1:1", "2:é")
    rows[0] = (1, "a", "en", 3, "abC", "")
    changed = {r.doc_id: r for r in merkle.manifest(spark.createDataFrame(rows, schema)).collect()}
    assert changed[1].root != found[1].root and changed[2].subroot == found[2].subroot


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle.manifest(empty).count() == 0
