"""Chat formatting: link tool calls with their results and write them as canonical JSON."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Mapping
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.tables import stage

# Workers receive these helpers by value, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALLS = "struct<tool_calls:array<struct<id:string,name:string,arguments:string>>>"
RESULT = "struct<tool_call_id:string,content:string>"
REFERENCE = r'"\$([^"\\]+)"'
LONGEST_NUMBER = 4_000  # digits
SURROGATE = re.compile("[\ud800-\udfff]")
TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
         "number": (int, float), "integer": int}


def schema_errors(value: Any, schema: Mapping[str, Any], at: str = "$") -> list[str]:
    """What in ``value`` breaks a JSON schema of types, properties, items, enums and ranges."""
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind in ("number", "integer")):
        return [f"{at}: not of type {kind}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{at}: not an allowed value")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            errors.append(f"{at}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{at}[{i}]")
    return errors


def escape_surrogates(text: str) -> str:
    """``text`` with halves of surrogate pairs, which have no UTF-8 form, as JSON escapes."""
    return SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical_json(value: Any) -> str:
    """JSON with sorted keys and without spaces, so equal values give equal text."""
    return escape_surrogates(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


class Unreadable(ValueError):
    """Why arguments cannot be used, in a few words."""


def parse_arguments(text: str) -> Any:
    """The JSON value of a call's arguments."""
    def whole_number(digits: str) -> int:
        if len(digits) > LONGEST_NUMBER:
            raise Unreadable("number too long")
        return int(digits)

    def refuse(name: str) -> None:
        raise Unreadable("not JSON")

    try:
        return json.loads(text, parse_int=whole_number, parse_constant=refuse)
    except Unreadable:
        raise
    except ValueError:
        raise Unreadable("not JSON") from None
    except RecursionError:
        raise Unreadable("nested too deeply") from None


def format_call(call_id: str, name: str | None, arguments: str | None, result: str | None,
                schemas: Mapping[str, Any]) -> tuple[list[str], str]:
    """Errors and canonical JSON of one linked call; arguments that cannot be read stay text."""
    call = {"id": call_id, "name": name, "result": result}
    try:
        value = parse_arguments(arguments or "null")
        errors = schema_errors(value, schemas[name]) if name in schemas else ["unknown tool"]
        return [*map(escape_surrogates, errors)], canonical_json(call | {"arguments": value})
    except Unreadable as error:
        reason = str(error)
    except RecursionError:
        reason = "nested too deeply"
    return [f"$: {reason}"], canonical_json(call | {"arguments": arguments})


def _levels(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """``(conv_id, place, level)``: calls that need nothing are 0, others one above what they need.

    One round for each level. Calls on a circle, or behind one, get no level.
    """
    placed = calls.join(needs, ["conv_id", "place"], "left_anti") \
        .select("conv_id", "place", F.lit(0).alias("level"))
    open_needs, level = needs, 0
    while True:
        latest = placed.where(F.col("level") == level).select("conv_id", F.col("place").alias("needed"))
        left = stage(open_needs.join(latest, ["conv_id", "needed"], "left_anti"), "open-references")
        freed = stage(open_needs.select("conv_id", "place").distinct()
                      .join(left, ["conv_id", "place"], "left_anti"), "freed-calls")
        if freed.isEmpty():
            return placed
        level += 1
        placed = placed.unionByName(freed.withColumn("level", F.lit(level)))
        open_needs = left


def _references(calls: DataFrame) -> DataFrame:
    """``(conv_id, place, needed)``: the places of the calls whose results each call's arguments name."""
    named = calls.select("conv_id", "place", F.explode(F.array_distinct(
        F.regexp_extract_all("call.arguments", F.lit(REFERENCE), F.lit(1)))).alias("call_id"))
    # A call that names its own id stands ahead of itself here, so it means an earlier call if there is one.
    both = calls.select("conv_id", "call_id", "place", F.col("place").alias("target")) \
        .unionByName(named.withColumn("target", F.lit(None).cast("int")))
    same_id = Window.partitionBy("conv_id", "call_id")
    ahead = same_id.orderBy("place", F.asc_nulls_first("target")).rowsBetween(Window.unboundedPreceding, 0)
    needed = F.coalesce(F.last("target", ignorenulls=True).over(ahead), F.min("target").over(same_id))
    return both.withColumn("needed", needed).where(F.col("target").isNull() & F.col("needed").isNotNull()) \
        .select("conv_id", "place", "needed")


def _answers(calls: DataFrame, results: DataFrame) -> DataFrame:
    """``(conv_id, place, answer)``: the result of each call that has one."""
    same_turn = Window.partitionBy("conv_id", "call_id", "call.turn")
    uses = calls.select("conv_id", "call_id", "place", F.col("call.turn").alias("turn"),
                        F.min("place").over(same_turn).alias("use"),
                        F.row_number().over(same_turn.orderBy("place")).alias("nth"))
    starts = uses.where(F.col("nth") == 1).select("conv_id", "call_id", "turn", "use")
    before = Window.partitionBy("conv_id", "call_id").orderBy("turn", F.col("answer").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    in_use = Window.partitionBy("conv_id", "use").orderBy("turn", "answer.content")
    given = results.unionByName(starts, allowMissingColumns=True) \
        .withColumn("use", F.last("use", ignorenulls=True).over(before)) \
        .where(F.col("answer").isNotNull() & F.col("use").isNotNull()) \
        .select("conv_id", "use", "answer", F.row_number().over(in_use).alias("nth"))
    return uses.join(given, ["conv_id", "use", "nth"]).select("conv_id", "place", "answer")


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Any]) -> DataFrame:
    """One row per tool call: ``(conv_id, position, call_id, status, errors, json)``.

    ``messages`` has ``(conv_id, turn, role, text)``. An assistant's text may be a JSON object with
    ``tool_calls`` (each with id, name and arguments); a tool's text has ``tool_call_id`` and
    ``content``. Other texts, null or not JSON, hold no call. Messages without a ``conv_id``, and calls and
    results without an id, cannot be linked and are left out.

    Ids may repeat in a conversation. The result of a call is the first one with its id in the same
    turn or later, before a later turn uses the id again. Calls that share id and turn take the
    results that follow in turn.

    An argument ``"$other-id"`` stands for the result of another call: the last one with that id
    ahead of it, or else the first one behind. ``position`` puts every call
    behind those it needs, then keeps the order of turns. ``status`` is ``circular`` for calls that
    wait for themselves, which come last, ``invalid`` if the arguments break the tool's schema in
    ``schemas`` or are not JSON, nested too deeply or hold a number of over 4,000 digits, ``unanswered`` without a result, else ``linked``.
    """
    parsed = messages.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull())
    calls = parsed.where(F.col("role") == "assistant") \
        .select("conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("nth", "call")) \
        .where(F.col("call.id").isNotNull()) \
        .select("conv_id", F.col("call.id").alias("call_id"),
                F.struct("turn", "nth", "call.name", "call.arguments").alias("call"))
    in_order = Window.partitionBy("conv_id").orderBy("call.turn", "call.nth", "call_id", "call")
    calls = stage(calls.withColumn("place", F.row_number().over(in_order)), "tool-calls")
    results = parsed.where(F.col("role") == "tool") \
        .select("conv_id", "turn", F.from_json("text", RESULT).alias("answer")) \
        .where(F.col("answer.tool_call_id").isNotNull()) \
        .select("conv_id", F.col("answer.tool_call_id").alias("call_id"), "turn", "answer")
    levels = _levels(calls, stage(_references(calls), "references"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("level"), "place")
    linked = calls.join(levels, ["conv_id", "place"], "left") \
        .join(_answers(calls, results), ["conv_id", "place"], "left") \
        .withColumn("position", F.row_number().over(order))

    @F.pandas_udf("errors array<string>, json string")
    def formatted(ids: pd.Series, names: pd.Series, arguments: pd.Series, results: pd.Series) -> pd.DataFrame:
        rows = [format_call(*row, schemas) for row in zip(ids, names, arguments, results)]
        return pd.DataFrame(rows, columns=["errors", "json"])

    done = linked.withColumn("done", formatted("call_id", "call.name", "call.arguments", "answer.content"))
    status = F.when(F.col("level").isNull(), "circular").when(F.size("done.errors") > 0, "invalid") \
        .when(F.col("answer").isNull(), "unanswered").otherwise("linked")
    return done.select("conv_id", "position", "call_id", status.alias("status"), "done.errors", "done.json")
