"""Link the tool calls of conversations to their results, as canonical JSON.

Calls and results meet in a hash join on their identifier.  A call comes after
the calls whose results it needs, so calls get a step each: the length of the
longest chain of needed calls before them.  Arguments are validated against the
tools' declared fields, and each linked call is serialised with sorted keys and
no white space.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import broadcast_if_small, stored

KEY = ["conv_id", "call_id"]
# JSON types by the kind of a variant value.
_KINDS = {"BIGINT": "integer", "DOUBLE": "number", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def _kind(value: Column) -> Column:
    name = F.schema_of_variant(value)
    kind = F.when(name.startswith("DECIMAL"), "number").when(name.startswith("ARRAY"), "array").when(name.startswith("OBJECT"), "object")
    for sql, json in _KINDS.items():
        kind = kind.when(name == sql, json)
    return kind


def _chains(needs: DataFrame) -> DataFrame:
    """Calls with a single need: rows (conv_id, call_id, root, far).

    ``root`` is the first call behind them with no or several needs, ``far`` the
    number of calls on the way.  Each round doubles how far a call looks back, so
    a chain of n calls takes log n rounds; calls in or behind a circle keep a root
    that has one need itself.
    """
    single = needs.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.first("needed").alias("root")).where("n = 1")
    chains = stored(single.select(*KEY, "root", F.lit(1).cast("long").alias("far")), "chains")
    longest = chains.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(longest.bit_length()):
        onward = chains.select("conv_id", F.col("call_id").alias("root"), F.col("root").alias("next"), F.col("far").alias("more"))
        further = chains.join(onward, ["conv_id", "root"], "left")
        further = stored(further.select(*KEY, F.coalesce("next", "root").alias("root"), (F.col("far") + F.coalesce("more", F.lit(0))).alias("far"), F.col("next").isNotNull().alias("moved")), "chains")
        chains = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return chains


def _steps(calls: DataFrame) -> DataFrame:
    """Rows (conv_id, call_id, step); a call in or behind a circle of needs has none.

    Chains of single needs are shortened to their roots first.  Then each round
    hands the steps of the calls settled last to the calls that need them, and
    settles those with no open need left.
    """
    needs = calls.select(*KEY, F.explode("needs").alias("needed")).distinct()
    known = calls.select("conv_id", F.col("call_id").alias("needed"))
    needs = stored(needs.join(known, ["conv_id", "needed"]), "needs")  # a call that is not there holds up nothing
    chains = _chains(needs)
    several = needs.groupBy(*KEY).agg(F.count(F.lit(1)).alias("open")).where("open > 1").withColumn("step", F.lit(0).cast("long"))
    waiting = stored(several, "waiting")
    links = needs.join(waiting.select(*KEY), KEY, "left_semi").join(chains.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left")
    links = stored(links.select(*KEY, F.coalesce("root", "needed").alias("root"), F.coalesce("far", F.lit(0)).alias("far")), "links")
    ready = stored(calls.select(*KEY).join(needs.select(*KEY).distinct(), KEY, "left_anti").withColumn("step", F.lit(0).cast("long")), "steps")
    settled = [ready]
    while not waiting.isEmpty() and not ready.isEmpty():
        met = links.join(ready.withColumnRenamed("call_id", "root"), ["conv_id", "root"])
        met = met.groupBy(*KEY).agg(F.count(F.lit(1)).alias("met"), F.max(F.col("step") + F.col("far") + 1).alias("least"))
        left = F.col("open") - F.coalesce("met", F.lit(0))
        waiting = stored(waiting.join(met, KEY, "left").select(*KEY, left.alias("open"), F.greatest("step", "least").alias("step")), "waiting")
        ready, waiting = waiting.where("open = 0").drop("open"), waiting.where("open > 0")
        settled.append(ready)
    roots = reduce(DataFrame.union, settled)
    behind = chains.join(roots.withColumnRenamed("call_id", "root"), ["conv_id", "root"]).select(*KEY, (F.col("step") + F.col("far")).alias("step"))
    return roots.union(behind)


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Give each call its result, its step, a verdict on its arguments and its JSON.

    ``calls``: conv_id, call_id, tool, arguments (JSON text), needs (array of
    call ids); ``results``: conv_id, call_id, content; ``tools``: tool, field,
    kind (a JSON type), required.  Other columns are not read.

    Returns ``conv_id, call_id, tool, step, valid, status, message``.  Status is
    ``linked``, ``no result``, ``no call`` or ``circular``.  Arguments are valid
    if they are a JSON object that holds every required field and only declared
    fields of the right kind (an integer is a number too).  Invalid JSON is kept
    as a string.  Of rows that repeat an identifier the smallest counts; rows
    without an identifier link with nothing and are left out.
    """
    calls = calls.where("conv_id is not null and call_id is not null").select(*KEY, "tool", "arguments", F.coalesce("needs", F.array().cast("array<string>")).alias("needs"))
    calls = calls.groupBy(*KEY).agg(F.min(F.struct("tool", "arguments", "needs")).alias("c")).select(*KEY, "c.*")
    calls = stored(calls, "calls")
    results = results.where("conv_id is not null and call_id is not null").groupBy(*KEY).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    fields = tools.groupBy("tool").agg(F.collect_set(F.struct("field", "kind", "required")).alias("fields"))

    linked = calls.join(results, KEY, "full").join(_steps(calls), KEY, "left").join(broadcast_if_small(fields, 1000), "tool", "left")
    parsed = linked.withColumn("parsed", F.try_parse_json("arguments"))
    is_object = F.coalesce(_kind(F.col("parsed")) == "object", F.lit(False))
    given = F.when(is_object, F.expr("cast(parsed as map<string, variant>)"))
    parsed = parsed.withColumn("given", F.transform_values(given, lambda _, v: F.coalesce(_kind(v), F.lit("null"))))
    right = F.forall(
        F.map_entries("given"),
        lambda g: F.exists("fields", lambda f: (f["field"] == g["key"]) & ((f["kind"] == g["value"]) | ((f["kind"] == "number") & (g["value"] == "integer")))),
    )
    complete = F.forall("fields", lambda f: ~f["required"] | F.array_contains(F.map_keys("given"), f["field"]))
    status = (
        F.when(F.col("tool").isNull() & F.col("arguments").isNull() & F.col("needs").isNull(), "no call")
        .when(F.col("step").isNull(), "circular")
        .when(F.col("answered").isNull(), "no result")
        .otherwise("linked")
    )
    arguments = F.coalesce(F.col("parsed"), F.expr("cast(arguments as variant)"))
    message = F.to_json(F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), F.col("content").alias("result"), F.col("tool").alias("tool")))
    return parsed.select(*KEY, "tool", "step", F.coalesce(right & complete, F.lit(False)).alias("valid"), status.alias("status"), message.alias("message"))
