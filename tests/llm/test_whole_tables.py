"""Text jobs over whole tables against brute-force versions, and columns of
documents that are named like those the library uses."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import decontamination, mixing, near_duplicates, sharding, tool_chats

PASSAGE = "one Two three, four five-six seven eight nine ten eleven twelve"
BENCHMARK = [(1, PASSAGE), (2, "Short item"), (2, "ten eleven"), (10, PASSAGE.upper()), (3, None), (4, " ?! ")]


def made_up_texts() -> list[str | None]:
    """Random words, some texts with a few words changed, and odd ones."""
    random = np.random.default_rng(11)
    texts: list[str | None] = []
    for _ in range(25):
        words = random.choice([f"Wort{i}é" for i in range(300)], random.integers(20, 90)).tolist()
        texts.append(" ".join(words))
        for changes in range(4):
            own = list(words)
            for place in random.integers(0, len(words), changes):
                own[place] = "changed"
            texts.append("\t".join(own))
    filler = "and so on " * 20
    texts += [None, "", " \n", "a b", "A  b", "a", f"{filler}{PASSAGE.lower()} {filler}", f"x {PASSAGE[:40]}", "a short ITEM; ten eleven", filler * 50]
    return texts


@pytest.fixture(scope="module")
def folder(spark, scratch):
    """Tables made up for the test."""
    rows = [(i, text, [None, "b", "a", "ü"][i % 7 % 4]) for i, text in enumerate(made_up_texts())]
    path = f"{scratch}/made-up-texts"
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_benchmark_passages(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = []
    for item, text in BENCHMARK:
        own = words(text)
        size = min(10, len(own))
        windows += [(str(item), own[i:i + size]) for i in range(len(own) - size + 1) if size]
    want = {}
    for i, text in enumerate(made_up_texts()):
        own, hit, items = words(text), set(), set()
        for item, window in windows:
            for begin in range(len(own) - len(window) + 1):
                if own[begin:begin + len(window)] == window:
                    hit.update(range(begin, begin + len(window)))
                    items.add(item)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want[i] = (len(own), len(hit), len(items), digest, bool(hit))
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in decontamination.benchmark_passages(spark, folder).collect()}
    assert got == want
    assert sum(w[4] for w in want.values()) == 2


def test_near_duplicates(spark, folder):
    sets = []
    for text in made_up_texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))})
    component = list(range(len(sets)))
    for a, first in enumerate(sets):
        for b in range(a):
            if first and 100 * len(first & sets[b]) >= 80 * len(first | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(spark, folder).collect()}
    assert got == {i: (len(own), component[i], component[i] == i) for i, own in enumerate(sets)}
    assert 25 < len(set(component)) < len(sets) - 25


def test_mixture(spark, folder):
    rows = mixing.mixture(spark, folder).collect()
    sizes = {i: len((text or "").split()) for i, text in enumerate(made_up_texts())}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    own, taken = Counter(), Counter()
    for r in rows:
        own[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    # Shares are handed out anew until no source is above twice its own size.
    weights = dict(zip(sorted(filter(None, own)) + [None], (3, 1, 2, 3), strict=True))
    targets: dict = {}
    while True:
        open_ = [s for s in own if s not in targets]
        level = (1.5 * sum(own.values()) - sum(targets.values())) / sum(weights[s] for s in open_)
        above = [s for s in open_ if level * weights[s] > 2 * own[s]]
        if not above:
            break
        targets |= {s: 2.0 * own[s] for s in above}
    targets |= {s: level * weights[s] for s in open_}
    assert {r.source: pytest.approx(r.target) for r in rows} == targets
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in own)


def test_columns_named_like_the_librarys_stay(spark, folder):
    names = ["_id", "_source", "_times", "_copy", "row", "id", "size", "times", "Passages", "language", "language_", "slice", "key", "tie", "stratum"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *(f"doc_id + {i} as `{name}`" for i, name in enumerate(names)))
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    for result in (mixing.mixed_documents(docs), decontamination.without_contaminated(docs, items), sharding.stratified_shards(docs)):
        assert result.columns[:len(docs.columns)] == docs.columns
        rows = result.collect()
        assert rows and all(r[name] == r.doc_id + i for r in rows for i, name in enumerate(names))


def test_texts_that_share_an_id_are_judged_by_themselves(spark):
    """Made up for the test: id 4 has a copy of another text, and one of its own."""
    one, two = (" ".join(f"{start}{i}" for i in range(30)) for start in "ab")
    docs = spark.createDataFrame([(1, one), (4, one), (4, two), (4, two), (5, two), (None, one)], "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, one), (1, one), (4, two)]


def test_long_chains_of_calls_take_few_rounds(spark, monkeypatch):
    """Made up for the test: each of 1,000 calls needs the one before."""
    rounds = []
    monkeypatch.setattr(tool_chats, "saved", lambda df: rounds.append(1) or df.checkpoint())
    calls = spark.range(1000).selectExpr(
        "1L as conv_id", "id as turn", "'assistant' as role", "cast(null as string) as text", "cast(id as string) as call_id",
        "'find' as tool", "'{}' as arguments", "array(cast(id - 1 as string)) as needs",
    )
    chat = tool_chats.format_tool_chats(calls, {"find": {}}).collect()
    assert Counter(r.status for r in chat) == {"unanswered": 1000}
    assert len(rounds) < 5
