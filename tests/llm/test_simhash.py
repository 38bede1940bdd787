"""SimHash groups against a brute-force version on small made-up documents."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import simhash


def brute_fingerprint(text: str | None, length: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i:i + length] for i in range(len(words) - length + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints: list[int], ids: list, distance: int) -> list:
    group = list(range(len(prints)))
    for i, x in enumerate(prints):
        for j in range(i):
            if (x ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    named = {g: min((ids[i] for i in range(len(ids)) if group[i] == g and ids[i] is not None), default=None) for g in group}
    return [named[g] for g in group]


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: random texts, near copies, copies, texts without
    words, NULLs and an id that occurs twice."""
    random = np.random.default_rng(3)
    texts = [" ".join(f"Wörd{i}" for i in random.integers(0, 900, n)) for n in (1, 3, 4, 5, 40, 300, 300, 4000)]
    near = [re.sub(r" (\S+)$", r"\t\n \1x", t.upper()) for t in texts]
    texts += near + texts[3:6] + ["", None, " \n ", " ", "Ä a\x0bB c"]
    return [(i, t) for i, t in enumerate(texts)] + [(None, texts[4]), (None, "alone without id"), (2, texts[6] + " more")]


@pytest.mark.parametrize("distance", [3, 4])
def test_groups_match_brute_force(spark, rows, distance):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = simhash.simhash_groups(docs, shingle_words=4, distance=distance).collect()
    prints = [brute_fingerprint(t, 4) for _, t in rows]
    groups = brute_groups(prints, [i for i, _ in rows], distance)
    want = [(i, p, g) for (i, _), p, g in zip(rows, prints, groups)]
    by_text = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted([(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got], key=by_text) == sorted(want, key=by_text)


@pytest.mark.parametrize("distance", [2, 3, 4])
@pytest.mark.parametrize("crowded", [5, simhash.CROWDED])
def test_crowded_and_small_keys_link_the_same_fingerprints(spark, distance, crowded):
    """Made up for the test: numbers that drift away from one, a few bits at a time."""
    random = np.random.default_rng(distance)
    prints = [int(x) for x in random.integers(0, 2**63, 20)]
    for _ in range(150):
        flips = random.choice(64, random.integers(1, 7), replace=False)
        prints.append(prints[random.integers(len(prints) // 2)] ^ sum(1 << int(b) for b in flips))
    prints = sorted({simhash._signed(p) for p in prints})
    nodes = spark.createDataFrame([(p, p) for p in prints], "id long, fingerprint long")
    for blocks in (distance + 1, distance + 3):
        pairs = simhash.close_pairs(nodes, distance, blocks, crowded)
        links = {(r.a, r.b) for r in pairs.collect()}
        linked = {p: p for p in prints}
        for a, b in links:
            assert ((a ^ b) % 2**64).bit_count() <= distance
            old, new = linked[a], linked[b]
            linked = {p: new if g == old else g for p, g in linked.items()}
        want = brute_groups([p % 2**64 for p in prints], prints, distance)
        smallest = {g: min(p for p in prints if linked[p] == g) for g in set(linked.values())}
        assert [smallest[linked[p]] for p in prints] == want


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_groups(docs).count() == 0


def test_spark_hashes_runs_alike(spark):
    text = "Four wörds make one run, far longer than the thirty-two bytes of a block"
    mine = spark.range(1).select(F.xxhash64(F.lit(text))).first()[0]
    assert mine % 2**64 == xxhash.xxh64_intdigest(text.encode(), simhash.SEED)
