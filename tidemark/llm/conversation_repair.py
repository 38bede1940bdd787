"""Repair conversations whose turns are out of form, with the fewest edits.

A conversation in form has an optional system turn, then user and assistant
turns by turns.  Keeping a turn, giving it another role, deleting it and
inserting an empty one have fixed costs; blank and repeated turns must go, and a
truncated turn costs more if it stays.

The least cost follows from the last turn backwards: what remains to be paid from each
turn on, for every state that the repaired part before it may end in.  Edits on
a cheapest way are arcs from state to state.  Among cheapest ways the one with
the least audit is wanted, the initials of its edits read as a text.  So
the arcs are ranked by their own edit, then by two edits, four and so on: the
rank of twice the length follows from an arc's rank and that of the arc so many
edits later.  The ranks say which arc to take, and the doubled pointers list the
whole way.

Sorted turns are packed into blocks, so a conversation of any length is spread
over many tasks: only the costs between blocks, a few numbers each, are handed on
in order.  The digest of a repaired text is the exception; it has to be read in
one go, block after block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.context import new_table_path
from tidemark.llm.tables import saved

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_TURNS = 1_000
BLOCK_CHARACTERS = 1_000_000
#: Repeated turns that are sent to all tasks at most; more are joined by a shuffle.
BROADCAST_TURNS = 200_000

# The repaired part so far: empty, a system turn, or it ends with a user or an
# assistant turn.  AFTER is the state once the next user or assistant turn is added.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
AFTER = np.array([USER, USER, ASSISTANT, USER])
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Edits in the order of their initials.
DELETE, INSERT, KEEP, RENAME = range(4)
INITIALS = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, RENAME: 1}
TRUNCATED_COST = 5
NEVER = 1 << 40
#: What is left to pay after the last turn: a lone user turn needs an answer,
#: a lone system turn a user turn and an answer.
AT_THE_END = (0, 2 * COST[INSERT], COST[INSERT], 0)

SOUND, BLANK, REPEATED, TRUNCATED = range(4)
STARTS = "sua"


def _kinds() -> tuple[np.ndarray, np.ndarray]:
    """Cost and next state of every edit, by kind of turn and state.  A turn's
    kind is its fault and its role's initial, see ``kind_of``."""
    cost = np.full((16, 4, 4), NEVER)
    state = np.tile(np.arange(4), (16, 4, 1))
    for kind in range(16):
        fault, role = divmod(kind, 4)
        cost[kind, DELETE] = COST[DELETE]
        cost[kind, INSERT], state[kind, INSERT] = COST[INSERT], AFTER
        if fault in (BLANK, REPEATED):
            continue
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        cost[kind, RENAME], state[kind, RENAME] = COST[RENAME] + more, AFTER
        if role == 0:
            cost[kind, KEEP, EMPTY], state[kind, KEEP, EMPTY] = COST[KEEP] + more, SYSTEM
        for q in range(4):
            if role in (1, 2) and AFTER[q] == (USER, ASSISTANT)[role - 1]:
                cost[kind, KEEP, q], state[kind, KEEP, q] = COST[KEEP] + more, AFTER[q]
    return cost, state


EDIT_COST, EDIT_STATE = _kinds()


def kind_of(fault: int, role: str) -> int:
    return 4 * fault + (STARTS.find(role[0]) if role and role[0] in STARTS else 3)


def costs_to_go(kinds: np.ndarray, first: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What is left to pay before each turn, by state; ``ends`` (one row per
    block) after the last one.  Block b has the turns first[b] to first[b + 1]."""
    left = np.empty((len(kinds), 4), dtype=np.int64)
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    after = ends[order].copy()
    for step in range(int(lengths.max(initial=0))):
        active = order[:np.searchsorted(-lengths[order], -step)]
        at = first[active + 1] - 1 - step
        cost, state = EDIT_COST[kinds[at]], EDIT_STATE[kinds[at]]
        taken = cost + np.take_along_axis(after[:len(active), None, :], state, axis=2)
        least = np.delete(taken, INSERT, axis=1).min(axis=1)
        once = least[:, AFTER] + COST[INSERT]
        least = np.minimum(np.minimum(least, once), once[:, AFTER] + COST[INSERT])
        after[:len(active)] = left[at] = least
    return left


def _chosen(nodes: np.ndarray, ranks: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The arc of least rank that leaves each wanted node; the last arc, which
    stands for the end, if none does."""
    order = np.lexsort((ranks[:-1], nodes))
    place = np.minimum(np.searchsorted(nodes[order], wanted), len(nodes) - 1)
    arcs = order[place]
    return np.where(nodes[arcs] == wanted, arcs, len(nodes))


def least_audits(kinds: np.ndarray, first: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> list[tuple[str, int]]:
    """The least audit among the cheapest, and the state it ends in, for each
    (block, state) of ``starts``."""
    left = costs_to_go(kinds, first, ends)
    turns, last = len(kinds), np.zeros(len(kinds), dtype=bool)
    last[first[1:] - 1] = True
    block = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Nodes: four states before every turn, then four after every block.
    onward = np.where(last, turns + block, np.arange(turns) + 1)
    target = np.where(np.arange(4)[None, :, None] == INSERT, np.arange(turns)[:, None, None], onward[:, None, None])
    target = 4 * target + EDIT_STATE[kinds]
    paid = EDIT_COST[kinds] + np.concatenate((left, ends)).ravel()[target]
    best = (paid == left[:, None, :]) & (paid < NEVER)
    turn, state, edit = np.nonzero(best.transpose(0, 2, 1))
    nodes, target = 4 * turn + state, target[turn, edit, state]

    end = len(nodes)
    ranks = np.append(edit + 1, 0)
    ahead = np.append(_chosen(nodes, ranks, target), end)
    jumps = [ahead]
    while (ahead != end).any():
        ranks = np.unique(ranks * (end + 5) + ranks[ahead], return_inverse=True)[1]
        ahead = ahead[ahead]
        jumps.append(ahead)

    arcs = _chosen(nodes, ranks, 4 * first[starts[:, 0]] + starts[:, 1])
    owner, place = np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64)
    for k in reversed(range(len(jumps))):
        further = jumps[k][arcs]
        there = further != end
        arcs = np.concatenate((arcs, further[there]))
        owner, place = np.concatenate((owner, owner[there])), np.concatenate((place, place[there] + (1 << k)))
    order = np.lexsort((place, owner))
    arcs, begin = arcs[order], np.searchsorted(owner[order], np.arange(len(starts) + 1))
    audit = np.frombuffer(INITIALS.encode(), np.uint8)[edit[arcs]].tobytes().decode()
    return [(audit[a:b], int(target[arcs[b - 1]] % 4)) for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)]


LEGAL = ("su", "ua", "au")
TURNS = "array<struct<role:string,text:string>>"
#: What is known of a block besides its turns: its number of repeated and other
#: faulty turns, of turns out of form, and the turn numbers, to be added up over blocks.
FACTS = (
    "blank long, duplicate long, truncated long, illegal long, first_role string, last_role string, "
    "first_turn long, last_turn long, distinct_turns long"
)
#: ``task`` and ``seq`` give the order of a conversation's blocks.
BLOCK = f"task int, seq long, whole boolean, kinds binary, costs array<long>, turns {TURNS}, {FACTS}"
PIECE = f"task int, seq long, audit string, cost long, turns {TURNS}, {FACTS}"
REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _typed(conversations: DataFrame, columns: str) -> T.StructType:
    """``columns`` after the conversation's id, which may have any type."""
    return T.StructType([conversations.schema["conv_id"], *T._parse_datatype_string(columns).fields])


def _is_illegal(before: str, after: str) -> int:
    return int(before[:1] + after[:1] not in LEGAL)


def _sorted_turns(conversations: DataFrame) -> DataFrame:
    """Turns in order, each with its own fault and, as ``again``, whether its
    role and text stood in an earlier turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("said", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    known = saved(
        rows.groupBy("conv_id", "said")
        .agg(F.count("*").alias("n"), F.max(F.col("turn").isNull()).alias("untimed"), F.min("turn").alias("first"))
        .where("n > 1").select(F.col("conv_id").alias("of"), F.col("said").alias("known"), F.when(~F.col("untimed"), F.col("first")).alias("first"))
    )
    small = F.broadcast(known) if known.count() <= BROADCAST_TURNS else known
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("said") == F.col("known"))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", BLANK).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    again = F.col("known").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first"))
    return (
        rows.join(small, same, "left")
        .select("conv_id", "turn", "role", "text", "said", fault.alias("fault"), again.alias("again"))
        .repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(16)))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )


def _block(rows: list[dict], task: int, seq: int, whole: bool) -> dict:
    faults = [REPEATED if row["fault"] != BLANK and row["again"] else row["fault"] for row in rows]
    kinds = np.array([kind_of(fault, row["role"]) for fault, row in zip(faults, rows, strict=True)])
    costs = None
    if not whole:
        # One run for each state in which the block may end.
        ends = np.where(np.eye(4, dtype=bool), 0, NEVER)
        costs = costs_to_go(np.tile(kinds, 4), np.arange(5) * len(kinds), ends)[::len(kinds)].ravel().tolist()
    turns = [row["turn"] for row in rows if row["turn"] is not None]
    return {
        "conv_id": rows[0]["conv_id"], "task": task, "seq": seq, "whole": whole, "kinds": bytes(kinds.tolist()), "costs": costs,
        "turns": [{"role": row["role"], "text": row["text"]} for row in rows],
        "blank": faults.count(BLANK), "duplicate": faults.count(REPEATED), "truncated": faults.count(TRUNCATED),
        "illegal": sum(_is_illegal(a["role"], b["role"]) for a, b in zip(rows, rows[1:])),
        "first_role": rows[0]["role"], "last_role": rows[-1]["role"],
        "first_turn": min(turns, default=None), "last_turn": max(turns, default=None), "distinct_turns": len(set(turns)),
    }


def _blocks(conversations: DataFrame) -> DataFrame:
    """Sorted turns, packed into blocks and written to a table.  A block is
    ``whole`` if it surely has all turns of its conversation; only others need ``costs``: what it
    costs to get from each state to each other one."""
    spark, schema = conversations.sparkSession, _typed(conversations, BLOCK)
    arrow_schema = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seq = TaskContext.get().partitionId(), 0
        # A task's first conversation may have begun in the task before, its last may go on.
        rows, size, begun, previous = [], 0, False, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                new = previous is None or previous["conv_id"] != row["conv_id"]
                if rows and (new or len(rows) == BLOCK_TURNS or size >= BLOCK_CHARACTERS):
                    out.append(_block(rows, task, seq, begun and new))
                    rows, size, begun, seq = [], 0, new, seq + 1
                # Copies with one turn number are neighbours.
                row["again"] |= not new and (previous["turn"], previous["said"]) == (row["turn"], row["said"])
                rows.append(row)
                size += len(row["text"])
                previous = row
            yield pa.RecordBatch.from_pylist(out, arrow_schema)
        if rows:
            yield pa.RecordBatch.from_pylist([_block(rows, task, seq, False)], arrow_schema)

    path = new_table_path(spark, "conversation-blocks")
    _sorted_turns(conversations).mapInArrow(pack, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


AUDITS = pa.list_(pa.struct([("audit", pa.string()), ("state", pa.int32())]))


def _audits(kinds: Column, ends: Column) -> Column:
    """For each block and each state before it, the audit and the state after it."""

    @F.arrow_udf("array<struct<audit:string,state:int>>")
    def audits(kinds: pa.Array, ends: pa.Array) -> pa.Array:
        if not len(kinds):
            return pa.array([], AUDITS)
        codes = [np.frombuffer(k, np.uint8) for k in kinds.to_pylist()]
        first = np.cumsum([0, *map(len, codes)])
        starts = np.stack((np.repeat(np.arange(len(codes)), 4), np.tile(np.arange(4), len(codes))), axis=1)
        ways = least_audits(np.concatenate(codes), first, np.array(ends.to_pylist(), dtype=np.int64), starts)
        found = [{"audit": audit, "state": state} for audit, state in ways]
        return pa.array([found[i:i + 4] for i in range(0, len(found), 4)], AUDITS)

    return audits(kinds, ends)


def _one_after_another(blocks: DataFrame, columns: str, step, forward: bool = True) -> DataFrame:
    """Walk through each conversation's blocks in order, or backwards.  ``step``
    takes a block and what it returned for the one before (None at first): the
    row to emit and the state to hand on."""
    schema = _typed(blocks, columns)
    arrow_schema = to_arrow_schema(schema)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if conversation != (row["conv_id"],):
                    conversation, state = (row["conv_id"],), None
                emitted, state = step(row, state)
                out.append({"conv_id": row["conv_id"], "task": row["task"], "seq": row["seq"], **emitted})
            yield pa.RecordBatch.from_pylist(out, arrow_schema)

    order = [F.col(c).asc() if forward else F.col(c).desc() for c in ("conv_id", "task", "seq")]
    return blocks.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(walk, schema)


def _left_to_pay(block: dict, after: list[int] | None) -> tuple[dict, list[int]]:
    ends = list(AT_THE_END) if after is None else after
    costs = np.array(block["costs"]).reshape(4, 4)  # by state after, then before
    return {"kinds": block["kinds"], "ends": ends, "final": after is None}, (costs + np.array(ends)[:, None]).min(axis=0).tolist()


def _taken(block: dict, before: int | None) -> tuple[dict, int]:
    before = EMPTY if before is None else before
    way = block["ways"][before]
    return {"before": before, "audit": way["audit"] + _answer(way["state"], block["final"])}, way["state"]


def _answer(state: int, final: bool) -> str:
    """A last user turn gets an empty answer."""
    return INITIALS[INSERT] if final and state == USER else ""


def _edited(block: dict) -> dict:
    """The block's turns after the edits of its audit, and their cost."""
    turns, cost, at, state = [], 0, 0, block["before"]
    for initial in block["audit"]:
        edit = INITIALS.index(initial)
        cost += COST[edit]
        if edit != INSERT:
            turn, fault = block["turns"][at], block["kinds"][at] // 4
            at += 1
        if edit == DELETE:
            continue
        if edit != INSERT and fault == TRUNCATED:
            cost += TRUNCATED_COST
        starts = edit == KEEP and state == EMPTY and turn["role"][0] == STARTS[0]
        state = SYSTEM if starts else int(AFTER[state])
        turns.append({
            "role": turn["role"] if edit == KEEP else ROLE[state], "text": "" if edit == INSERT else turn["text"],
        })
    return block | {"turns": turns, "cost": cost}


def _pieces(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired blocks: those of conversations that are one block, and those of
    the others."""
    blocks = _blocks(conversations)
    schema = _typed(conversations, PIECE)
    arrow_schema = to_arrow_schema(schema)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_edited(block) for block in batch.to_pylist()], arrow_schema)

    end = F.array(*map(F.lit, AT_THE_END)).cast("array<long>")
    whole = blocks.where("whole").withColumn("way", _audits(F.col("kinds"), end)[EMPTY])
    answer = F.when(F.col("way.state") == USER, INITIALS[INSERT]).otherwise("")
    whole = whole.select("*", F.lit(EMPTY).alias("before"), F.concat("way.audit", answer).alias("audit")).drop("way", "costs")

    split = blocks.where("not whole")
    place = "task int, seq long"
    priced = _one_after_another(
        split.select("conv_id", "task", "seq", "kinds", "costs"), f"{place}, kinds binary, ends array<long>, final boolean", _left_to_pay, forward=False
    )
    tried = priced.repartition("task", "seq").select("conv_id", "task", "seq", "final", _audits(F.col("kinds"), F.col("ends")).alias("ways"))
    taken = _one_after_another(tried, f"{place}, before int, audit string", _taken)
    split = split.join(taken.drop("conv_id"), ["task", "seq"])
    return whole.mapInArrow(edit, schema), split.mapInArrow(edit, schema)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (sorts
    the turns of a conversation), ``role`` and ``text``.  See ``repair_reports``."""
    whole, split = _pieces(conversations)
    return whole.unionByName(split).select("conv_id", "task", "seq", F.posexplode("turns").alias("number", "turn")).select(
        "conv_id", F.struct("task", "seq", "number").alias("place"), "turn.role", "turn.text"
    )


def _report(pieces: Iterator[dict]) -> dict:
    total = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "distinct_turns"), 0)
    digest, audit, empty, before, first, last = hashlib.sha256(), [], True, None, None, None
    for piece in pieces:
        for name in total:
            total[name] += piece[name]
        if before is not None:
            total["illegal"] += _is_illegal(before, piece["first_role"])
        before = piece["last_role"]
        if piece["first_turn"] is not None:
            total["distinct_turns"] -= last == piece["first_turn"]
            first, last = piece["first_turn"] if first is None else first, piece["last_turn"]
        audit.append(piece["audit"])
        if piece["turns"]:
            lines = "\n".join(f"{turn['role']}:{turn['text']}" for turn in piece["turns"])
            digest.update((lines if empty else f"\n{lines}").encode())
            empty = False
    gaps = 0 if first is None else last - first + 1 - total["distinct_turns"]
    return total | {"gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_reports(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation (``conv_id``, ``turn``, ``role``,
    ``text``) and what its repair does.

    - ``gaps``: numbers missing between the first and the last turn.
    - ``blank``, ``duplicate`` and ``truncated`` turns: without a character but white
      space; said before by the same role; not ending in ``.``, ``!`` or ``?``.  A turn
      counts under the first that holds.
    - ``illegal``: neighbours that are not a system and a user turn, or a user
      and an assistant turn either way, by their initials.
    - ``cost`` and ``audit``: the sum and the initials of the edits, in order: keep
      (0), rename (1), delete (2), insert (5); a truncated turn that stays adds 5.
    - ``repaired_sha256``: digest of the repaired turns, a line ``role:text`` each.

    Turns are sorted by number, role and text, NULL first.  A NULL role or text
    counts as empty, so such a turn is deleted or renamed.  Rows without a
    ``conv_id`` are one conversation.  Repeated rows are duplicates.  Other
    columns are left aside; an empty table stays empty.
    """
    whole, split = _pieces(conversations)
    schema = _typed(conversations, REPORT)
    arrow_schema = to_arrow_schema(schema)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        pieces = (piece for batch in batches for piece in batch.to_pylist())
        for (conversation,), own in groupby(pieces, key=lambda piece: (piece["conv_id"],)):
            out.append({"conv_id": conversation, **_report(own)})
            if len(out) == BLOCK_TURNS:
                yield pa.RecordBatch.from_pylist(out, arrow_schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, arrow_schema)

    in_order = split.repartition("conv_id").sortWithinPartitions("conv_id", "task", "seq")
    return whole.mapInArrow(report, schema).unionByName(in_order.mapInArrow(report, schema))
