"""Linking tool calls in chats with their results, in an order that respects dependencies.

A call belongs to a conversation and may use the result of one earlier call (``after_id``).
Calls and results are joined by conversation and call id. A call's depth is the number of
calls that have to come first; sorting by depth gives a topological order. It is found by
doubling: each round, every call takes over the depth of the call it waits for and then waits
for what that one waits for, so a chain of n calls needs log n rounds.

Arguments are checked against the parameters of the called tool, and each call is written with
its result as canonical JSON: keys sorted, no white space.

Of calls or results that share an id in a conversation, the first turn counts. An ``after_id``
that names no call counts as none. Calls without conversation or call id are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

KEYS = ["conv_id", "call_id"]
# JSON types as Spark names them.
JSON_TYPES = {"BIGINT": "integer", "STRING": "string", "BOOLEAN": "boolean", "DOUBLE": "number", "VOID": "null"}


def first_turns(rows: DataFrame, *columns: str) -> DataFrame:
    """One row for each call id: the one of the first turn."""
    first = F.min(F.struct("turn", *columns)).alias("r")
    return rows.dropna(subset=KEYS).groupBy(*KEYS).agg(first).select(*KEYS, "r.*")


def depths(calls: DataFrame) -> DataFrame:
    """The depth of each call; null if calls wait for one another in a circle."""
    known = calls.select("conv_id", F.col("call_id").alias("after_id"), F.lit(True).alias("known"))
    state = stored(
        calls.select(*KEYS, "after_id").join(known, ["conv_id", "after_id"], "left")
        .select(*KEYS, F.when(F.col("known"), F.col("after_id")).alias("up"), F.coalesce(F.col("known").cast("long"), F.lit(0)).alias("depth")),
        "call-depths",
    )
    rounds = state.count().bit_length()  # enough for a single chain of all calls
    for _ in range(rounds):
        if state.where("up is not null").isEmpty():
            break
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        state = stored(
            state.join(above, ["conv_id", "up"], "left")
            .select(*KEYS, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")),
            "call-depths",
        )
    return state.select(*KEYS, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def json_type(value: Column) -> Column:
    name = F.schema_of_variant(value)
    kind = F.when(name.startswith("DECIMAL"), "number").when(name.startswith("ARRAY"), "array").otherwise("object")
    for spark_name, json_name in JSON_TYPES.items():
        kind = F.when(name == spark_name, json_name).otherwise(kind)
    return kind


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a JSON object of arguments, as an array of messages.

    ``parameters`` is an array of parameter, type and required; null for an unknown tool.
    """
    given = F.map_entries(F.from_json(F.when(F.try_parse_json(arguments).isNotNull(), arguments), "map<string,variant>"))
    types = F.transform(given, lambda e: F.struct(e["key"].alias("name"), json_type(e["value"]).alias("type")))

    def fits(argument: Column, parameter: Column) -> Column:
        wider = (parameter["type"] == "number") & (argument["type"] == "integer")
        return (argument["name"] == parameter["parameter"]) & ((argument["type"] == parameter["type"]) | wider)

    wrong = F.filter(types, lambda a: ~F.exists(parameters, lambda p: fits(a, p)))
    absent = F.filter(parameters, lambda p: p["required"] & ~F.exists(types, lambda a: a["name"] == p["parameter"]))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.concat(
            F.transform(wrong, lambda a: F.concat(F.lit("unexpected "), a["type"], F.lit(" "), a["name"])),
            F.transform(absent, lambda p: F.concat(F.lit("missing "), p["parameter"])),
        ))
    )


def link_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """Every call with its depth, the errors of its arguments, and its canonical JSON.

    ``calls``: conv_id, call_id, turn, after_id, name, arguments (JSON text). ``results``:
    conv_id, call_id, turn, content. ``parameters``: name (of the tool), parameter, type (a JSON
    type), required; a tool without parameters has a row with null parameter. ``result`` is null
    in the JSON of a call that was never answered, and ``arguments`` where they are no JSON.
    """
    calls = stored(first_turns(calls, "after_id", "name", "arguments"), "calls")
    answers = first_turns(results, "content").select(*KEYS, "content")
    tools = parameters.groupBy("name").agg(
        F.array_sort(F.collect_list(F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type", "required")))).alias("parameters")
    )
    record = F.struct(
        F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")
    )
    return (
        calls.join(depths(calls), KEYS).join(answers, KEYS, "left").join(tools, "name", "left")
        .select(
            *KEYS, "turn", "depth", argument_errors(F.col("arguments"), F.col("parameters")).alias("errors"),
            F.col("content").isNotNull().alias("answered"), F.to_json(record, {"ignoreNullFields": "false"}).alias("json"),
        )
    )
