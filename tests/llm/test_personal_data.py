"""Identifiers found by their contexts.  All texts, keys, passwords and numbers
are made up for the tests."""

from __future__ import annotations

import hashlib

from tidemark.llm import personal_data

KINDS = personal_data.ALL_KINDS


def found(spark, texts: list[str | None]) -> list[list[tuple[str, str]]]:
    """(kind, text) of all spans of each text."""
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = sorted(personal_data.find_personal_data(table).collect(), key=lambda r: r.id)
    return [[(KINDS[s.kind], (text or "")[s.start:s.end]) for s in r.spans] for text, r in zip(texts, rows, strict=True)]


def random_word(seed: int) -> str:
    return hashlib.sha256(str(seed).encode()).hexdigest()[:32]


def test_unseen_identifiers_are_found_in_known_contexts(spark):
    seeds = [f"{'abcdefghijkl'[i]} please call me at +49 30 123456{i:02} or write" for i in range(12)]
    seeds += [f"login with password={random_word(i)} today" for i in range(12)]
    unseen = ["please call me at 030 5550 1234", "login with password=correcthorsebattery9 now"]
    others = ["the order 030 5550 1234 was sent", "see correcthorsebattery9 there", "pay by 4111 1111 1111 1112", None, ""]
    got = found(spark, [*seeds, *unseen, *others])
    assert all(len(spans) == 1 for spans in got[:24])
    assert got[24:26] == [[("phone", "030 5550 1234")], [("secret", "correcthorsebattery9")]]
    assert got[26:] == [[]] * len(others)


def test_access_keys_are_found_anywhere(spark):
    key = "AKIA" + "Q2W3E4R5T6Z7U8I9"
    assert found(spark, [f"über {key}, and", f"x{key}"]) == [[("secret", key)], []]


def test_counterexamples_speak_against_a_context(spark):
    valid = ["4111 1111 1111 1111", "5500 0000 0000 0004", "4012 8888 8888 1881", "6011 0000 0000 0004", "4222 2222 2222 2220"]
    invalid = [f"4111 1111 1111 {n}" for n in range(2000, 2040) if n % 10 == 2]
    texts = [f"item no {number} here" for number in [*valid, *invalid]] + ["item no 1234 5678 here"]
    assert found(spark, texts)[-1] == []


def test_columns_may_share_names_with_results(spark):
    table = spark.createDataFrame([(1, "a@b.de", 5, 6, 7, 8)], "id long, text string, base int, spans int, others int, _row int")
    rows = personal_data.find_personal_data(table)
    assert rows.columns == ["id", "others", "_row", "base", "spans"]
    assert [(r.others, r._row, len(r.base), len(r.spans)) for r in rows.collect()] == [(7, 8, 1, 1)]
