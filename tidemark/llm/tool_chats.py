"""Chats with tool calls as canonical JSON lines, ready for training.

Calls and results are joined by their identifier, arguments are checked
against the tools' schemas, and calls are put in an order in which each comes
after the calls whose results it needs.  Only built-in functions run on the
rows, and the result has a row per message, so that no task holds a whole
conversation.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import saved

#: Tool -> field -> (JSON type, whether it is required).
Schemas = Mapping[str, Mapping[str, tuple[str, bool]]]

#: JSON types and the types that Spark reports for their values.
TYPES = {
    "string": "^STRING$",
    "integer": "^BIGINT$",
    "number": r"^(BIGINT|DOUBLE|DECIMAL\(.*\))$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY",
    "object": "^OBJECT",
}
KEY = ["conv_id", "call_id"]


def arguments_fit(tool: Column, arguments: Column, schemas: Schemas) -> Column:
    """Whether ``arguments``, a VARIANT, has the fields that the tool's schema
    asks for, each of its type, and no others.  False for unknown tools."""

    def fits(fields: Mapping[str, tuple[str, bool]]) -> Column:
        known = F.array(*map(F.lit, fields)) if fields else F.array().cast("array<string>")
        tests = [F.size(F.array_except(F.json_object_keys(F.to_json(arguments)), known)) == 0]
        for name, (kind, required) in fields.items():
            value = F.try_variant_get(arguments, f"$.{name}", "variant")
            right = F.schema_of_variant(value).rlike(TYPES[kind])
            tests.append(F.when(value.isNull(), F.lit(not required)).otherwise(right))
        return reduce(Column.__and__, tests)

    cases = reduce(lambda c, item: c.when(tool == item[0], fits(item[1])), schemas.items(), F.when(F.lit(False), F.lit(False)))
    return F.coalesce(cases.otherwise(False), F.lit(False))


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step), so that calls sorted by turn and step come after
    those they need.

    Needed calls of earlier turns come first anyway, so a chain of calls through
    many turns takes no rounds here.  ``step`` is 0 for calls that need no others
    than these, else one more than the latest they need; NULL for calls that wait
    for each other.  ``calls`` has one row per conv_id and call_id, with ``turn``
    and ``needs``.  Needed calls that don't exist are ignored.
    """
    needed = calls.select("conv_id", F.col("call_id").alias("need"), F.col("turn").alias("need_turn"))
    waiting = saved(
        calls.select(*KEY, "turn", F.explode("needs").alias("need")).join(needed, ["conv_id", "need"])
        .where(F.coalesce(F.col("need_turn") >= F.col("turn"), F.lit(True))).select(*KEY, "need").distinct()
    )
    left, step = waiting.count(), 1
    steps = calls.select(*KEY).join(waiting, KEY, "left_anti").withColumn("step", F.lit(0))
    while left:
        blocked = waiting.select("conv_id", F.col("call_id").alias("need")).distinct()
        still = saved(waiting.join(blocked, ["conv_id", "need"], "left_semi"))
        steps = steps.unionByName(waiting.select(*KEY).distinct().join(still, KEY, "left_anti").withColumn("step", F.lit(step)))
        now = still.count()
        if now == left:
            return steps.unionByName(still.select(*KEY).distinct().withColumn("step", F.lit(None).cast("int")))
        waiting, left, step = still, now, step + 1
    return steps


def format_tool_chats(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """One JSON line per message: (conv_id, turn, step, part, call_id, status,
    line).  Sorted by turn, step, call_id and part, the lines of a conversation
    form the chat.

    ``messages`` has conv_id, turn, role and text; calls also have call_id,
    tool, arguments (JSON text) and needs (call_ids); results have the role
    ``tool`` and the call_id they answer.  A call is ``linked``,
    ``unanswered``, ``invalid`` (arguments) or ``circular``; a result without
    a call is ``orphan``; other messages are ``plain``.  Of calls, or results,
    that share an identifier in a conversation the earliest is linked; the
    others are ``repeated``.  Calls and results without a conv_id are
    ``unlinked``.  Results take the turn of the call they are linked to.  NULL
    texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    is_call = F.col("call_id").isNotNull() & ~F.col("role").eqNullSafe("tool")
    is_result = F.col("call_id").isNotNull() & F.col("role").eqNullSafe("tool")

    def numbered(rows: DataFrame, *columns: str) -> DataFrame:
        """``nth`` is 1 for the earliest row of an identifier."""
        order = Window.partitionBy(*KEY).orderBy("turn", *columns)
        return rows.select(*KEY, "turn", *columns, F.row_number().over(order).alias("nth"))

    calls = saved(numbered(messages.where(is_call), "tool", "arguments", "needs"))
    # Only the earliest meet in the join: the numbers of other results are negative.
    results = numbered(messages.where(is_result).withColumn("text", text), "text").withColumnRenamed("turn", "result_turn")
    results = results.withColumn("nth", F.when(F.col("nth") == 1, 1).otherwise(-F.col("nth")))
    steps = call_steps(calls.where("nth = 1 and conv_id is not null")).withColumn("nth", F.lit(1))
    parsed = F.try_parse_json("arguments")
    status = (
        F.when(F.col("conv_id").isNull(), "unlinked")
        .when(F.col("nth") != 1, "repeated")
        .when(F.col("is_call").isNull(), "orphan")
        .when(~F.col("fit"), "invalid")
        .when(F.col("step").isNull(), "circular")
        .when(F.col("is_result").isNull(), "unanswered")
        .otherwise("linked")
    )
    linked = (
        calls.withColumn("fit", arguments_fit(F.col("tool"), parsed, schemas)).withColumn("is_call", F.lit(True))
        .join(steps, [*KEY, "nth"], "left")
        .join(results.withColumn("is_result", F.lit(True)), [*KEY, "nth"], "full")
        .withColumn("status", status)
    )
    function = F.struct(F.coalesce(F.to_json(parsed), "arguments").alias("arguments"), F.col("tool").alias("name"))
    call_line = F.to_json(F.struct(F.lit("assistant").alias("role"), F.array(F.struct(function.alias("function"), F.col("call_id").alias("id"))).alias("tool_calls")))
    result_line = F.to_json(F.struct(F.col("text").alias("content"), F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id")))
    parts = F.filter(
        F.array(
            F.when(F.col("is_call"), F.struct(F.lit(1).alias("part"), call_line.alias("line"))),
            F.when(F.col("is_result"), F.struct(F.lit(2).alias("part"), result_line.alias("line"))),
        ),
        lambda p: p.isNotNull(),
    )
    about_calls = linked.select(
        "conv_id", F.coalesce("turn", "result_turn").alias("turn"), "step", "call_id", "status", F.explode(parts).alias("p")
    ).select("conv_id", "turn", "step", "p.part", "call_id", "status", "p.line")
    spoken = messages.where(~is_result & (F.col("text").isNotNull() | ~is_call)).select(
        "conv_id", "turn", F.lit(0).alias("step"), F.lit(0).alias("part"), F.lit(None).cast("string").alias("call_id"),
        F.lit("plain").alias("status"), F.to_json(F.struct(text.alias("content"), "role")).alias("line"),
    )
    return spoken.unionByName(about_calls)
