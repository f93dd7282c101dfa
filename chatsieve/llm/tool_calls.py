"""Link tool calls to their results and write them as canonical JSON lines, with DataFrame functions only.

A conversation's calls and results meet by identifier.  A call may name an
earlier call that it needs; calls are ordered so that a call comes after the one
it needs.  Arguments are checked against the tool's schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.session import run_dir

#: What each type of a schema may look like once parsed.
TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "object": "OBJECT<.*>",
    "array": "ARRAY<.*>",
}
#: In JSON text: a string, which stays, or a number whose fraction ends in zeros.
_STRING_OR_ZEROS = r'("(?:[^"\\]++|\\.)*+")|(-?\d+)\.0+(?=[,}\]])|(-?\d+\.\d*[1-9])0+(?=[,}\]])'
Schemas = dict[str, dict[str, tuple[str, bool]]]


def argument_errors(tool: Column, arguments: Column, schemas: Schemas) -> Column:
    """What is wrong with parsed ``arguments``, as an array of texts, empty if nothing.

    ``schemas`` has for each tool its parameters with their type and whether they are required.
    """
    checks = F.when(tool.isNull() | ~tool.isin(*schemas), F.array(F.lit("unknown tool"))).when(
        arguments.isNull() | ~F.schema_of_variant(arguments).startswith("OBJECT"), F.array(F.lit("arguments are no object"))
    )
    for name, parameters in schemas.items():
        errors = []
        for parameter, (kind, required) in parameters.items():
            found = F.schema_of_variant(F.try_variant_get(arguments, f"$.{parameter}", "variant"))
            absent = found.isNull() | (found == "VOID")
            fits = found.rlike(f"^({TYPES[kind]})$")
            if kind == "integer":  # 1.0 is one, and so is a number beyond 64 bits
                number = F.try_variant_get(arguments, f"$.{parameter}", "double")
                fits = found.rlike(f"^({TYPES['number']})$") & (number % 1 == 0)
            errors.append(F.when(absent, F.lit(f"{parameter} is missing") if required else None).when(
                ~fits, F.lit(f"{parameter} is no {kind}")
            ))
        checks = checks.when(tool == name, F.array_compact(F.array(*errors)))
    return checks


def call_levels(spark: SparkSession, calls: DataFrame, folder: str) -> DataFrame:
    """``id, level``: how many calls must come before each of ``calls`` (``id, needs``).

    Every round doubles the distance that is known, so a chain of n calls takes
    log2(n) rounds.  Needs that are no call count as met.  Calls on or behind a
    circle get a null level.
    """
    ids = calls.select(F.col("id").alias("known"))
    calls.join(ids, F.col("needs") == F.col("known"), "left").select(
        "id", F.col("known").alias("needs"), F.when(F.col("known").isNull(), 0).otherwise(1).cast("long").alias("level")
    ).write.parquet(f"{folder}/round-0")
    total = spark.read.parquet(f"{folder}/round-0").count()
    for i in range(total.bit_length() + 1):
        now = spark.read.parquet(f"{folder}/round-{i}")
        if now.filter("needs is not null").isEmpty():
            return now.select("id", "level")
        ahead = now.select(F.col("id").alias("at"), F.col("needs").alias("next"), F.col("level").alias("more"))
        now.join(ahead, F.col("needs") == F.col("at"), "left").select(
            "id", F.col("next").alias("needs"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")
        ).write.parquet(f"{folder}/round-{i + 1}")
    return spark.read.parquet(f"{folder}/round-{total.bit_length() + 1}").select(
        "id", F.when(F.col("needs").isNull(), F.col("level")).alias("level")
    )


def link_tool_calls(spark: SparkSession, events: DataFrame, schemas: Schemas) -> DataFrame:
    """Pair the calls and results in ``events`` and return one row per pair, in an order that respects needs.

    ``events`` has ``conv_id, turn, kind`` (``call`` or ``result``), ``call_id,
    tool, arguments`` (JSON), ``needs`` (another call's id) and ``content``.
    Returns ``conv_id, call_id, turn, result_turn, level, status, errors, line``.

    ``status`` is ``linked``, ``no result``, ``no call`` or, for calls that wait
    for each other, ``circle``.  A call or result that occurs again under its
    identifier counts once, with its earliest turn.  Events without an
    identifier stay alone.  ``line`` is JSON with sorted keys, no blanks and no
    zeros at the end of fractions, so that 1e2, 100.0 and 100 are written alike.
    Arguments that are no JSON, or repeat a key, stay in it as ``arguments_text``.
    """
    folder = run_dir(spark, "tool-calls")
    key = F.struct("conv_id", F.coalesce("call_id", F.concat(F.lit("\u0000"), F.col("turn").cast("string"))).alias("call_id"))
    whole = F.struct("turn", "tool", "arguments", "needs", "content")
    events.filter(F.col("kind").isin("call", "result")).groupBy("kind", key.alias("id")).agg(
        F.min(whole).alias("first"), F.first("call_id").alias("call_id")
    ).write.parquet(f"{folder}/events")
    stored = spark.read.parquet(f"{folder}/events")
    calls = stored.filter("kind = 'call'")
    needs = F.when(F.col("first.needs").isNotNull(), F.struct(F.col("id.conv_id"), F.col("first.needs").alias("call_id")))
    levels = call_levels(spark, calls.select("id", needs.alias("needs")), f"{folder}/levels")
    results = stored.filter("kind = 'result'").select(F.col("id").alias("result_id"), F.col("first").alias("result"))
    called = calls.join(levels.withColumnRenamed("id", "level_id"), F.col("id") == F.col("level_id")).select("id", "first", "level")
    pairs = called.join(results, F.col("id") == F.col("result_id"), "left").unionByName(
        results.join(calls.select("id"), F.col("id") == F.col("result_id"), "left_anti"), allowMissingColumns=True
    )
    parsed = F.col("parsed")
    errors = F.when(F.col("id").isNotNull(), argument_errors(F.col("first.tool"), parsed, schemas)).otherwise(F.array().cast("array<string>"))
    status = (
        F.when(F.col("id").isNull(), "no call")
        .when(F.col("level").isNull(), "circle")
        .when(F.col("result_id").isNull(), "no result")
        .otherwise("linked")
    )
    one = F.coalesce("id", "result_id")
    call_id = F.when(~one["call_id"].startswith("\u0000"), one["call_id"])
    line = F.to_json(
        F.struct(
            parsed.alias("arguments"),
            F.when(parsed.isNull(), F.col("first.arguments")).alias("arguments_text"),
            call_id.alias("call_id"),
            F.col("first.tool").alias("name"),
            F.col("result.content").alias("result"),
        )
    )
    order = (one["conv_id"], F.col("level").asc_nulls_last(), F.coalesce("first.turn", "result.turn"), call_id)
    # Range partitioning reads its input twice, so arguments are parsed after it, and once for all their checks.
    ordered = pairs.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn("parsed", F.try_parse_json("first.arguments")).select(
        one["conv_id"].alias("conv_id"),
        call_id.alias("call_id"),
        F.col("first.turn").alias("turn"),
        F.col("result.turn").alias("result_turn"),
        "level",
        status.alias("status"),
        errors.alias("errors"),
        F.regexp_replace(line, _STRING_OR_ZEROS, "$1$2$3").alias("line"),
    )
