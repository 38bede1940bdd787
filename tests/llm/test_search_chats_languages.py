"""Search, tool chats, language identification and the corpus pipeline."""

from __future__ import annotations

import json
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import language_id, tool_chats

WORDS = {
    "de": "der und die nicht ist das ein wir haben zwischen Straße keine werden schon Haus".split(),
    "en": "the and of that this with have between street nothing would already house which".split(),
    "fr": "le et les pas est une nous avons entre rue rien seront déjà maison quelque".split(),
}


def sentences(language: str, count: int, seed: int) -> list[str]:
    chosen = np.random.default_rng(seed).choice(WORDS[language], (count, 12))
    return [" ".join(words) for words in chosen]


def test_languages_of_held_out_texts(spark):
    rows = [(i, text, lang) for lang in WORDS for i, text in enumerate(sentences(lang, 40, 1))]
    model = language_id.learn_languages(
        spark.createDataFrame([*rows, (1, None, "de"), (2, "text", None)], "doc_id long, text string, lang string"),
        os.path.join(os.environ["TOKENIZER_DIR"], language_id.PIECES_FILE),
    )
    held_out = [(text, lang) for lang in WORDS for text in sentences(lang, 20, 2)]
    odd = [(None, "und"), ("", "und"), ("12 + 34 = ?", "und")]
    found = language_id.identify_languages(spark.createDataFrame([*held_out, *odd], "text string, right string"), model).collect()
    assert [r.language.name for r in found] == [r.right for r in found]
    assert all(0 <= r.language.score <= 1 for r in found)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """Made up for the test: one conversation with every kind of call."""
    rows = [
        (1, 0, "user", "Hi", None, None, None, None),
        (1, 1, "assistant", None, "b", "find", '{"query": "x", "limit": 3}', ["a"]),
        (1, 1, "assistant", None, "a", "find", '{"query": "y"}', None),
        (1, 2, "tool", "seen", "a", None, None, None),
        (1, 3, "assistant", None, "c", "find", '{"limit": "many", "query": "z"}', None),
        (1, 4, "assistant", None, "d", "find", '{"query": "z"}', ["e"]),
        (1, 4, "assistant", None, "e", "find", '{"query": "z"}', ["d"]),
        (1, 5, "tool", None, "lost", None, None, None),
    ]
    messages = spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string, needs array<string>"
    )
    chat = tool_chats.format_tool_chats(messages, {"find": {"query": ("string", True), "limit": ("integer", False)}}).collect()
    status = {r.call_id: r.status for r in chat}
    assert status == {None: "plain", "a": "linked", "b": "unanswered", "c": "invalid", "d": "circular", "e": "circular", "lost": "orphan"}
    assert {r.call_id: r.step for r in chat if r.call_id in ("a", "b")} == {"a": 0, "b": 1}
    line = next(r.line for r in chat if r.call_id == "b")
    function = json.loads(line)["tool_calls"][0]["function"]
    assert function == {"arguments": '{"limit":3,"query":"x"}', "name": "find"}


def test_repeated_calls_and_results_keep_their_lines(spark):
    """Made up for the test: identifiers used again, and no conversation."""
    rows = [
        (1, 1, "assistant", None, "a", "find", "{}"), (1, 2, "tool", "first", "a", None, None),
        (1, 3, "assistant", None, "a", "find", "{}"), (1, 4, "tool", "second", "a", None, None),
        (1, 4, "tool", "second", "a", None, None),
        (None, 1, "assistant", None, "a", "find", "{}"), (None, 2, "tool", "third", "a", None, None),
    ]
    messages = spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string"
    ).withColumn("needs", F.lit(None).cast("array<string>"))
    chat = tool_chats.format_tool_chats(messages, {"find": {}}).collect()
    assert sorted((r.conv_id or 0, r.turn, r.part, r.status, json.loads(r.line).get("content")) for r in chat) == [
        (0, 1, 1, "unlinked", None), (0, 2, 2, "unlinked", "third"), (1, 1, 1, "linked", None), (1, 1, 2, "linked", "first"),
        (1, 3, 1, "repeated", None), (1, 4, 2, "repeated", "second"), (1, 4, 2, "repeated", "second"),
    ]


def test_near_duplicate_stage_keeps_one_row_of_each_group(spark):
    """Made up for the test: a copy, a repeated row, one id with two texts, and
    columns named like those the stage uses."""
    base, other = (" ".join(sentences("en", 5, seed)) for seed in (3, 4))
    rows = [(1, base), (1, base), (2, base), (3, other), (4, "short"), (4, "not the same at all"), (5, None), (None, "no id")]
    docs = spark.createDataFrame([(*row, 0, 0) for row in rows], "doc_id long, text string, id int, component_id int")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept.collect())) == sorted(
        [(1, base), (3, other), (4, "short"), (4, "not the same at all"), (5, ""), (0, "no id")]
    )


def test_pipeline_drops_copies_and_benchmark_texts(spark, scratch):
    """Made up for the test."""
    texts = [(f"{lang}{i}", " ".join(sentences(lang, 6, 100 + i)), lang) for lang in WORDS for i in range(12)]
    rows = [(i, text, lang, lang) for i, (_, text, lang) in enumerate(texts)]
    rows += [(100, rows[0][1], "de", "de"), (101, None, None, None), (102, "", "en", "en")]
    folder = f"{scratch}/pipeline-tables"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(rows[5][1].split()[20:34]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in found.collect()}
    assert found.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    assert ids and ids <= set(range(len(texts))) - {5}
