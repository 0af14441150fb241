"""Linking of tool calls in chats: calls, their results and what they refer to.

A call's argument may be the text ``$<call id>``, which stands for the result of
that earlier call in the same conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsynth.llm.stored import stored

_KEY = ["conv_id", "call_id"]
#: JSON types by the start of Spark's name for them.
_KINDS = {"string": "STRING", "integer": "BIGINT|DECIMAL\\(\\d+,0\\)", "number": "BIGINT|DECIMAL|DOUBLE|FLOAT", "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT", "null": "VOID"}


def _depths(calls: DataFrame) -> DataFrame:
    """``depth`` of each call: 0 without references, else one more than the deepest call it refers to.

    Calls on a circle of references, or behind one, are left out.  There is one
    pass for each depth, over the calls that still wait.
    """
    refers = calls.select(*_KEY, F.explode(F.array_distinct("refers")).alias("needs"))
    known = calls.select("conv_id", F.col("call_id").alias("needs"))
    waiting = stored(refers.join(known, ["conv_id", "needs"], "left_semi"), "references")
    ready = calls.select(*_KEY).join(waiting, _KEY, "left_anti").withColumn("depth", F.lit(0))
    depths, depth = ready, 0
    while not waiting.isEmpty():
        depth += 1
        met = ready.select("conv_id", F.col("call_id").alias("needs"))
        still = stored(waiting.join(met, ["conv_id", "needs"], "left_anti"), "references")
        ready = stored(waiting.select(*_KEY).distinct().join(still, _KEY, "left_anti").withColumn("depth", F.lit(depth)), "ready-calls")
        if ready.isEmpty():
            break
        depths, waiting = depths.union(ready), still
    return depths


def link_tool_calls(messages: DataFrame, tools: DataFrame, broadcast_tools: int = 10_000) -> DataFrame:
    """Join tool calls with their results, order and validate them, and write each as canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``, ``name``
    and ``arguments`` (JSON text).  A row with role ``assistant`` and a call id is a
    call, one with role ``tool`` a result; other rows are ignored, as are rows
    with a null conversation or call id.  ``tools`` has a row per parameter:
    ``name``, ``parameter`` (null for a tool without any), ``kind`` (a JSON type)
    and ``required``.

    Returns one row per call id of a conversation: ``conv_id``, ``call_id``,
    ``call_turn``, ``result_turn``, ``depth``, ``problems`` and ``record``.  Sorted by
    ``depth`` and ``call_turn``, each call follows all that it refers to; ``depth``
    is null on a circle of references.  ``record`` holds the arguments, id, name
    and result, with sorted keys and no spaces; arguments that are no valid JSON stay as text.  If an id is used again, the
    first call and the first result count.  ``problems`` is empty for a call
    that has its result after it and arguments that match the tool's schema.
    Tools are broadcast only if there are at most ``broadcast_tools``.
    """
    messages = messages.select("conv_id", "turn", "role", "text", "call_id", "name", "arguments").where("conv_id is not null and call_id is not null")
    first_call = F.min(F.struct("turn", "name", "arguments")).alias("call")
    calls = messages.where("role = 'assistant'").groupBy(*_KEY).agg(first_call, F.count(F.lit(1)).alias("n_calls"))
    results = messages.where("role = 'tool'").groupBy(*_KEY).agg(F.min(F.struct("turn", "text")).alias("result"), F.count(F.lit(1)).alias("n_results"))
    linked = calls.join(results, _KEY, "full_outer").withColumn("given", F.expr("try_cast(try_parse_json(call.arguments) as map<string, variant>)"))
    names = F.expr("transform(map_entries(given), e -> struct(e.key as key, schema_of_variant(e.value) as kind, try_variant_get(e.value, '$', 'string') as text))")
    linked = linked.withColumn("given", names)
    refers = F.transform(F.filter("given", lambda g: (g.kind == "STRING") & g.text.startswith("$")), lambda g: F.substring(g.text, F.lit(2), F.length(g.text)))
    linked = stored(linked.withColumn("refers", F.coalesce(refers, F.array().cast("array<string>"))), "linked-calls")

    schemas = tools.where("name is not null").groupBy("name").agg(F.collect_set(F.when(F.col("parameter").isNotNull(), F.struct("parameter", "kind", F.coalesce("required", F.lit(False)).alias("required")))).alias("parameters"))
    if schemas.count() <= broadcast_tools:
        schemas = F.broadcast(schemas)
    made = linked.where("call is not null")
    depths = _depths(made)
    full = linked.join(schemas, linked.call["name"] == schemas["name"], "left").drop("name").join(depths, _KEY, "left")

    pattern = F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair])
    given, parameters = F.col("given"), F.col("parameters")
    is_reference = lambda g: (g.kind == "STRING") & F.exists("refers", lambda r: F.concat(F.lit("$"), r) == g.text)
    problem = lambda when, what: F.when(when, F.array(F.lit(what))).otherwise(F.array().cast("array<string>"))
    listed = lambda found, what, name: F.coalesce(F.transform(found, lambda x: F.concat(F.lit(what), x[name])), F.array().cast("array<string>"))
    unknown = F.filter(given, lambda g: ~F.exists(parameters, lambda p: p.parameter == g.key))
    missing = F.filter(parameters, lambda p: p.required & ~F.exists(given, lambda g: g.key == p.parameter))
    wrong = F.filter(given, lambda g: ~is_reference(g) & F.exists(parameters, lambda p: (p.parameter == g.key) & ~F.regexp_like(g.kind, F.concat(F.lit("^("), F.element_at(pattern, p.kind), F.lit(")")))))
    called = F.col("call").isNotNull()
    problems = F.concat(
        problem(~called, "no call"),
        problem(F.col("result").isNull(), "no result"),
        problem(F.col("result.turn") <= F.col("call.turn"), "result before call"),
        problem((F.col("n_calls") > 1) | (F.col("n_results") > 1), "repeated id"),
        problem(called & given.isNull(), "arguments are no JSON object"),
        problem(called & parameters.isNull(), "unknown tool"),
        problem(called & F.col("depth").isNull(), "circular reference"),
        listed(missing, "missing argument ", "parameter"),
        listed(unknown, "unknown argument ", "key"),
        listed(wrong, "wrong type of ", "key"),
    )
    record = F.struct(F.coalesce(F.try_parse_json("call.arguments"), F.col("call.arguments").cast("variant")).alias("arguments"), F.col("call_id").alias("id"), F.col("call.name").alias("name"), F.col("result.text").alias("result"))
    return full.select(*_KEY, F.col("call.turn").alias("call_turn"), F.col("result.turn").alias("result_turn"), "depth", F.array_sort(problems).alias("problems"), F.to_json(record, {"ignoreNullFields": "false"}).alias("record"))
