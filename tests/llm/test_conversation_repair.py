"""Conversation repair against a brute-force search, on made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import re

import numpy as np
import pytest

from tidemark.llm import conversation_repair as repair

TEXTS = ["Hello there.", "What now?", "Go!", "cut off", "no end, ", " \n ", "", "Yes. \t", "Ünd dann?", "a:b."]


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Least (cost, audit) over all edits, by trying them in that order.  Rows
    are (role, text, fault)."""
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, form, lines = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", form):
            return cost, audit, list(lines)
        short = form[:1] + form[-1:]
        if (at, short) in seen:
            continue
        seen.add((at, short))

        def go(more, initial, onward, role, text):
            if re.fullmatch("s?(ua)*u?", form + role[0]):
                heapq.heappush(queue, (cost + more, audit + initial, onward, form + role[0], (*lines, f"{role}:{text}")))

        for role in ("user", "assistant"):
            go(5, "I", at, role, "")
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, form, lines))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                if role:
                    go(more, "K", at + 1, role, text)
                for new in ("user", "assistant"):
                    go(more + 1, "R", at + 1, new, text)


def expected(rows: list[tuple]) -> tuple:
    """The report of one conversation's rows (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    judged, said = [], set()
    for _, role, text in rows:
        bare = text.rstrip(repair.WHITE_SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in said else "truncated" if bare[-1] not in ".!?" else ""
        said.add((role, text))
        judged.append((role, text, fault))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, audit, lines = cheapest(judged)
    faults = [f for _, _, f in judged]
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines


@pytest.fixture(scope="module")
def chats():
    """Made up for the test: turns in and out of form, repeated ones, NULLs, a
    long conversation, one of a single text, and rows without an id."""
    random = np.random.default_rng(11)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    chats = {}
    for conversation in [None, *range(120)]:
        size = 900 if conversation == 7 else int(random.integers(1, 14))
        rows = []
        for turn in range(size):
            role = ("user", "assistant")[turn % 2] if random.random() < 0.5 else roles[random.integers(len(roles))]
            text = TEXTS[random.integers(len(TEXTS))]
            rows.append((turn, role, f"{turn} {text}" if random.random() < 0.7 else text))
            if random.random() < 0.1:
                rows.append(rows[-1])
            if random.random() < 0.05:
                rows.append((None, role, None if random.random() < 0.5 else text))
        chats[conversation] = rows
    chats[500] = [(turn // 5, "user", "The same.") for turn in range(300)]
    return chats


@pytest.fixture(scope="module")
def table(spark, chats):
    rows = [(c, t, r, x, 1) for c, own in chats.items() for t, r, x in own]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, seq int").repartition(5)


def test_repair_is_cheapest_with_the_least_audit(table, chats):
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_reports(table).collect()}
    assert got == {c: expected(rows)[0] for c, rows in chats.items()}


def test_repaired_turns_are_in_form(table, chats):
    lines: dict = {}
    for r in sorted(repair.repaired_turns(table).collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {c: own for c, rows in chats.items() if (own := expected(rows)[1])}


def test_long_conversations_are_spread_over_blocks(spark):
    """Made up for the test: 3,500 turns in form but for every 701st."""
    rows = [(1, i, ("user", "assistant")[i % 2], "" if i % 701 == 5 else f"Turn {i}.") for i in range(3_500)]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    assert repair._blocks(table).count() >= 4
    (got,) = repair.repair_reports(table).collect()
    assert tuple(got)[1:] == expected([row[1:] for row in rows])[0]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_reports(empty).count() == 0
