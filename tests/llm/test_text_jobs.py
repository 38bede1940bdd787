"""Text jobs against brute-force versions on small made-up documents."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import decontamination, mixing, near_duplicates, personal_data, range_coder, sharding, token_counts, token_files

WORDS = [f"word{i}" for i in range(400)]


def text(seed: int, length: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, length))


@pytest.fixture(scope="module")
def docs(spark):
    """Made up for the test: copies, a near copy, an item's passage, NULLs."""
    base = text(1)
    near = " ".join([*base.split()[:-1], "other"])
    rows = [
        (1, base, "a"), (2, base, "a"), (3, near.upper(), None), (4, text(2), "b"), (5, None, "b"), (6, "", None),
        (7, "one two", "c"), (8, f"{text(3)} {text(9, 12)} {text(4)}", "c"), (9, text(5, 5000), "a"), (10, " \n ", "b"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_near_duplicates_are_grouped_and_others_are_not(docs):
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, shingle_words=4).collect()}
    assert groups == {1: 1, 2: 1, 3: 1} | {i: i for i in range(4, 11)}


def test_benchmark_passages_are_found_by_word(spark, docs):
    items = spark.createDataFrame([(20, text(9, 12)), (21, None), (22, "")], "item_id long, text string")
    found = {r.doc_id: r.found for r in decontamination.find_passages(docs, items).collect()}
    assert [(h.first, h.end) for h in found[8].hits] == [(60, 72)]
    assert found[8]["items"] == ["20"]
    assert all(not f.hits for i, f in found.items() if i != 8)
    assert {r.doc_id for r in decontamination.without_contaminated(docs, items).collect()} == set(found) - {8}


def test_mix_takes_each_sources_target(docs):
    rows = mixing.mix_amounts(docs).collect()
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[r.source] - r.target) <= 0.5 for r in rows)
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in mixing.mix_amounts(docs).collect()}


def test_shards_differ_by_one_row_and_have_no_gaps(docs):
    shards: dict[int, list[int]] = {}
    for r in sharding.stratified_shards(docs, shards=3).collect():
        shards.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, shards.values())) == [3, 3, 4]
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert mixing.mix_amounts(none).count() == 0
    assert sharding.stratified_shards(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0


def test_personal_data_matches_python_expressions(spark):
    # Made up for the test.
    texts = ["a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111 1111 1111", "+1 (017) 555-7713+1", None, "9" * 5000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.base] for r in personal_data.find_personal_data(table).collect()}
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert got == {0: [m.span() for m in mail.finditer(texts[0])], 1: [(0, 7), (8, 15)], 2: [(0, 19)], 3: [(0, 17)], 4: [], 5: []}


@pytest.mark.parametrize("count", [0, 1, range_coder.LANES, 3 * range_coder.LANES + 7])
def test_range_coder_round_trip(count):
    ids = np.random.default_rng(count).zipf(1.3, count).clip(0, 999).astype(np.uint32)
    table = range_coder.Table(range_coder.scaled_frequencies(np.bincount(ids, minlength=1000)))
    states, words = range_coder.encode(ids, table)
    assert (range_coder.decode(states, words, count, table, table.symbols()) == ids).all()


def test_token_files_and_counts_match_the_tokenizers(docs, spark, scratch):
    sentencepiece, tokenizers = pytest.importorskip("sentencepiece"), pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    model = os.path.join(folder, token_counts.PIECES_FILE)
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    whole = tokenizers.Tokenizer.from_file(os.path.join(folder, token_files.TOKENIZER_FILE))
    path = f"{scratch}/token-files"
    token_files.write_token_files(docs, os.path.join(folder, token_files.TOKENIZER_FILE), path)
    files = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for r in sorted(token_counts.with_token_counts(docs, model).collect(), key=lambda r: r.doc_id):
        assert r.n_tokens == len(pieces.encode(r.text or ""))
        ids = np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (files[r.doc_id].start, zlib.crc32(files[r.doc_id].ids)) == (start, zlib.crc32(ids.tobytes()))
        start += len(ids)
