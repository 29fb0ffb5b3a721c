"""Link the tool calls of conversations to their results, and write them as canonical JSON.

Calls and results meet by conversation and call id in a hash join. A call may refer to results of others,
as {"$result": id} anywhere in its arguments; `depth` orders calls so that each follows all that it refers
to: sort a conversation by depth, turn and call_id. Arguments are checked against the tool's schema. Turns
that neither call nor answer pass through as messages.

Conversations are ordered one at a time, from their ids alone. One with more than LINKS_AT_ONCE references
is ordered by joins instead, a depth at a time.

Defined results: status is the first that applies of `message`, `no_call` (a result without a call),
`bad_arguments` (no JSON object, one with numbers that JSON lacks, or nested deeper than NESTED), `unknown_tool`,
`invalid_arguments`, `no_id` (a call whose conversation or id is null; depth is null), `circular` (no order
exists; depth is null), `no_result`, and `ok`. Of repeated results the first by turn counts; repeated calls are
kept, each with the result. References to unknown ids are ignored. Null ids never match. Half a surrogate pair
is written as its escape. Further columns are not read.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

REFERENCE = "$result"
KEYS = ["conv_id", "call_id"]
NESTED = 200
LINKS_AT_ONCE = 1_000_000
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}
_HALF_PAIR = re.compile("[\ud800-\udfff]")


def canonical(value: object) -> str:
    """JSON with sorted keys and no blanks."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return _HALF_PAIR.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def _number(text: str) -> float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"{text} is no JSON number")
    return value


def nesting(value: object) -> int:
    """How many objects and arrays lie in one another."""
    depth, level = 0, [value]
    while level := [v for v in level if isinstance(v, dict | list)]:
        depth, level = depth + 1, [part for v in level for part in (v.values() if isinstance(v, dict) else v)]
    return depth


def parsed(text: str | None) -> dict | None:
    """The JSON object that a text holds, if it holds one."""
    try:
        value = json.loads(text or "", parse_float=_number, parse_constant=_number)
    except (ValueError, RecursionError):
        return None
    deep = text.count("{") + text.count("[") > NESTED and nesting(value) > NESTED
    return value if isinstance(value, dict) and not deep else None


def references(value: object) -> list[str]:
    """Ids of the results that a JSON value refers to."""
    if isinstance(value, dict):
        if isinstance(value.get(REFERENCE), str):
            return [] if _HALF_PAIR.search(value[REFERENCE]) else [value[REFERENCE]]
        value = list(value.values())
    return [r for v in value for r in references(v)] if isinstance(value, list) else []


def is_a(value: object, kind: str) -> bool:
    """Whether a JSON value is of a type, by its name in JSON schemas; nothing is of an unknown type."""
    return isinstance(value, _TYPES.get(kind, ())) and (kind == "boolean" or not isinstance(value, bool))


def fits(arguments: dict, schema: dict) -> bool:
    """Whether arguments meet a schema with `properties` and `required`; others are not allowed.

    A property's `type` is a name or a list of names; without one, any value will do, as will a reference always."""
    properties = schema.get("properties", {})
    if any(name not in arguments for name in schema.get("required", [])):
        return False
    for name, value in arguments.items():
        if name not in properties:
            return False
        kinds = properties[name].get("type", list(_TYPES))
        refers = isinstance(value, dict) and REFERENCE in value
        if not refers and not any(is_a(value, kind) for kind in ([kinds] if isinstance(kinds, str) else kinds)):
            return False
    return True


def order(links: Iterable[dict]) -> list[tuple[str, int]]:
    """Ids and depths of the calls of one conversation (call_id, other) that can be ordered; ids that refer to none have depth 0."""
    followers, unmet = defaultdict(list), defaultdict(int)
    for link in links:
        followers[link["other"]].append(link["call_id"])
        unmet[link["call_id"]] += 1
    depth, ready, placed = 0, [other for other in followers if other not in unmet], []
    while ready:
        placed += [(call, depth) for call in ready]
        then = []
        for call in (follower for call in ready for follower in followers.get(call, ())):
            unmet[call] -= 1
            if not unmet[call]:
                then.append(call)
        depth, ready = depth + 1, then
    return placed


def depths(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and depth of all calls (conv_id, call_id, refers) that have ids and can be ordered."""
    ids = calls.select(*KEYS).dropna().distinct()
    named = calls.select(*KEYS, F.explode("refers").alias("other")).dropna().distinct()
    links = stored(named.join(ids.withColumnRenamed("call_id", "other"), ["conv_id", "other"], "left_semi").select(*KEYS, "other"), "call-references")
    large = stored(links.groupBy("conv_id").count().where(F.col("count") > LINKS_AT_ONCE).select("conv_id"), "large-conversations")

    @F.pandas_udf("array<struct<call_id: string, depth: int>>")
    def ordered(conversations: pd.Series) -> pd.Series:
        return conversations.map(lambda links: [{"call_id": call, "depth": depth} for call, depth in order(links)])

    gathered = links.join(large, "conv_id", "left_anti").groupBy("conv_id").agg(F.collect_list(F.struct("call_id", "other")).alias("links"))
    placed = gathered.select("conv_id", F.inline(ordered("links")))
    if not large.isEmpty():
        placed = placed.union(depths_by_joins(links.join(large, "conv_id", "left_semi")))
    free = ids.join(links, KEYS, "left_anti").withColumn("depth", F.lit(0))
    return free.union(placed.where("depth > 0"))


def depths_by_joins(links: DataFrame) -> DataFrame:
    """The same as `order` for conversations of any size; each depth takes a few Spark jobs."""
    needs = stored(links, "call-references")
    waiting = stored(needs.select(*KEYS).union(needs.select("conv_id", "other")).distinct(), "waiting-calls")
    placed, depth = waiting.limit(0).withColumn("depth", F.lit(0)), 0
    while not waiting.isEmpty():
        unmet = needs.join(waiting.withColumnRenamed("call_id", "other"), ["conv_id", "other"], "left_semi")
        then = stored(waiting.join(unmet, KEYS, "left_semi"), "waiting-calls")
        ready = stored(waiting.join(then, KEYS, "left_anti"), "ready-calls")
        if ready.isEmpty():
            break
        placed, waiting, depth = placed.union(ready.withColumn("depth", F.lit(depth))), then, depth + 1
    return placed


def link(calls: DataFrame, results: DataFrame, schemas: dict[str, dict], messages: DataFrame | None = None) -> DataFrame:
    """conv_id, call_id, turn, depth, status and record (canonical JSON) of all calls, of results without one, and of messages.

    `calls`: conv_id, call_id, turn, name, arguments (JSON text); `results`: conv_id, call_id, turn, content;
    `messages`: conv_id, turn, role, content."""

    @F.pandas_udf("string")
    def said(role: pd.Series, content: pd.Series) -> pd.Series:
        return pd.Series([canonical({"role": r, "content": c}) for r, c in zip(role, content, strict=True)], dtype=object)

    @F.pandas_udf("array<string>")
    def refers(arguments: pd.Series) -> pd.Series:
        return arguments.map(lambda text: references(parsed(text) or {}))

    @F.pandas_udf("status string, record string")
    def checked(found: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for call_id, name, text, content, called, answered, identified, ordered in found.itertuples(index=False):
            arguments = parsed(text)
            if not called:
                status = "no_call"
            elif arguments is None:
                status = "bad_arguments"
            elif name not in schemas:
                status = "unknown_tool"
            elif not fits(arguments, schemas[name]):
                status = "invalid_arguments"
            elif not identified:
                status = "no_id"
            else:
                status = "circular" if not ordered else "ok" if answered else "no_result"
            rows.append((status, canonical({"id": call_id, "name": name, "arguments": text if arguments is None else arguments, "result": content})))
        return pd.DataFrame(rows, columns=["status", "record"])

    calls = stored(calls.select(*KEYS, "turn", "name", "arguments", refers("arguments").alias("refers"), F.lit(True).alias("called")), "calls")
    first = results.groupBy(*KEYS).agg(F.min(F.struct("turn", "content")).alias("first")).withColumn("answered", F.lit(True))
    both = calls.join(first, KEYS, "full").join(depths(calls), KEYS, "left")
    sides = F.struct("call_id", "name", "arguments", F.col("first.content").alias("content"), F.coalesce("called", F.lit(False)).alias("called"), F.coalesce("answered", F.lit(False)).alias("answered"), (F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()).alias("identified"), F.col("depth").isNotNull().alias("ordered"))
    linked = both.withColumn("checked", checked(sides)).select(*KEYS, F.coalesce("turn", "first.turn").alias("turn"), "depth", "checked.status", "checked.record")
    if messages is None:
        return linked
    none = lambda name: F.lit(None).cast(linked.schema[name].dataType).alias(name)
    return linked.union(messages.select("conv_id", none("call_id"), "turn", none("depth"), F.lit("message"), said("role", "content")))
