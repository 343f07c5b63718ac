"""Linking tool calls with their results for chat training data.

Calls and results of a conversation are joined by identifier. A call may use the result of an earlier one,
which gives each a step: it comes after the call it depends on. Arguments are checked against the tool's
schema, and a call is written with its result as canonical JSON: sorted keys, no spaces.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardon.llm.tables import stored

_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list,
          "null": type(None)}
_SURROGATE = re.compile("[\ud800-\udfff]")


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _finite(number: str) -> float:
    value = float(number)
    return value if math.isfinite(value) else _refuse(number)


def parse_arguments(text: str | None) -> dict | None:
    """The arguments as a dictionary, or None where the text is no JSON object or holds a number too large for one."""
    try:
        value = json.loads(text or "", parse_constant=_refuse, parse_float=_finite)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def writable(text: str) -> str:
    """Lone surrogates, which no UTF-8 text can hold, as JSON escapes."""
    return _SURROGATE.sub(lambda c: f"\\u{ord(c[0]):04x}", text)


def _is(value: object, kind: str) -> bool:
    return isinstance(value, _KINDS[kind]) and not (isinstance(value, bool) and kind != "boolean")


def violations(value: object, schema: dict, name: str = "") -> list[str]:
    """What breaks a schema of ``type`` (one or a list), ``enum``, ``required``, ``properties``, ``additionalProperties`` and ``items``.

    Objects and arrays are checked at every depth; ``a.b`` and ``a[0]`` name what lies inside them.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        return [f"{writable(name)} is no {' or '.join(kinds)}"]
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        return [f"{writable(name)} is not allowed"]
    found = []
    if isinstance(value, dict):
        inside = lambda key: writable(f"{name}.{key}" if name else key)
        known = schema.get("properties", {})
        found += [f"missing {inside(key)}" for key in schema.get("required", []) if key not in value]
        for key, own in sorted(value.items()):
            if key in known:
                found += violations(own, known[key], inside(key))
            elif schema.get("additionalProperties") is False:
                found.append(f"unknown {inside(key)}")
    elif isinstance(value, list) and "items" in schema:
        for i, own in enumerate(value):
            found += violations(own, schema["items"], f"{name}[{i}]")
    return found


def canonical(value: object) -> str:
    return writable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, step`` of calls with a ``_parent``; ``step`` is NULL for calls that wait for each other.

    Every round doubles the distance that a call looks back, so a chain of n calls takes log n rounds.
    """
    own = calls.select("conv_id", "call_id")
    parents = own.select(F.col("conv_id").alias("_c"), F.col("call_id").alias("_p"))
    looks = calls.select("conv_id", "call_id", "_parent")
    state = (looks.join(parents, looks["conv_id"].eqNullSafe(F.col("_c")) & (looks["_parent"] == F.col("_p")), "left")
             .select("conv_id", "call_id", F.col("_p").alias("_up"),
                     F.when(F.col("_p").isNull(), 0).otherwise(1).cast("long").alias("step")))
    state = stored(state, "call-steps")
    n = state.count()
    for _ in range(n.bit_length() + 1):
        if state.where("_up IS NOT NULL").isEmpty():
            break
        ahead = state.select(F.col("conv_id").alias("_c"), F.col("call_id").alias("_i"), F.col("_up").alias("_next"),
                             F.col("step").alias("_more"))
        state = stored(state.join(ahead, state["conv_id"].eqNullSafe(F.col("_c")) & (state["_up"] == F.col("_i")), "left")
                       .select("conv_id", "call_id", F.col("_next").alias("_up"),
                               (F.col("step") + F.coalesce("_more", F.lit(0))).alias("step")), "call-steps")
    return state.select("conv_id", "call_id", F.when(F.col("_up").isNull(), F.col("step")).alias("step"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: ``conv_id, step, turn, call_id, n_rows, status, violations, message``.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` (JSON) and ``after``, the call whose result it
    uses, if any; ``results`` has ``conv_id, call_id, content``. Sorted by ``step`` and ``turn``, every call follows the
    one it depends on. ``status`` is the first that holds of: ``no_id``, ``circular``, ``unknown_tool``, ``invalid_arguments``,
    ``no_result``, ``linked``. Only linked calls have a ``message``, the canonical JSON of call and result.

    Equal calls, and equal results of one identifier, count as one, and ``n_rows`` says how many rows a call had. If an identifier
    has different calls or results, the first by turn and content are linked; each other one has a row of its own with the status
    ``repeated_id`` and itself as ``message``. Calls without an identifier are not joined, and each combination of values gives one row.
    ``after`` may name a call that isn't there; the call then starts at step 0. NULL is a conversation of its own. Extra columns are ignored.
    """
    fields = ("turn", "name", "arguments", "after")
    distinct = stored(calls.where("call_id IS NOT NULL").groupBy("conv_id", "call_id", *fields).agg(F.count(F.lit(1)).alias("n_rows"))
                      .withColumn("_nth", F.row_number().over(Window.partitionBy("conv_id", "call_id").orderBy(*fields))), "calls")
    named = distinct.where("_nth = 1").withColumnRenamed("after", "_parent")
    contents = stored(results.where("call_id IS NOT NULL").select("conv_id", "call_id", "content").distinct().withColumn(
        "_nth", F.row_number().over(Window.partitionBy("conv_id", "call_id").orderBy(F.col("content").asc_nulls_last()))), "results")
    answers = contents.where("_nth = 1").select(F.col("conv_id").alias("_rc"), F.col("call_id").alias("_ri"), "content", F.lit(True).alias("_answered"))
    steps = call_steps(named).select(F.col("conv_id").alias("_sc"), F.col("call_id").alias("_si"), "step")
    linked = (named.join(answers, named["conv_id"].eqNullSafe(F.col("_rc")) & (named["call_id"] == F.col("_ri")), "left")
              .join(steps, named["conv_id"].eqNullSafe(F.col("_sc")) & (named["call_id"] == F.col("_si"))))
    inputs = ("conv_id", "step", "turn", "call_id", "n_rows", "name", "arguments", "content", "_answered", "_nth")
    unnamed = (calls.where("call_id IS NULL").groupBy("conv_id", "turn", "call_id", "name", "arguments")
               .agg(F.count(F.lit(1)).alias("n_rows"))
               .withColumns({"step": F.lit(None).cast("long"), "content": F.lit(None).cast("string"),
                             "_answered": F.lit(None).cast("boolean")}))
    # Only results that belong to a call are told apart; one without a call is no part of the output.
    called = named.select(F.col("conv_id").alias("_nc"), F.col("call_id").alias("_ni"))
    more = contents.where("_nth > 1").join(called, F.col("conv_id").eqNullSafe(F.col("_nc")) & (F.col("call_id") == F.col("_ni")), "left_semi")
    rows = linked.select(*inputs)
    for others in (unnamed, distinct.where("_nth > 1"), more.withColumn("n_rows", F.lit(None).cast("long"))):
        rows = rows.unionByName(others.select(*(c for c in inputs if c in others.columns)), allowMissingColumns=True)

    def judge(call_id, step, name, arguments, content, answered, nth, n_rows) -> tuple[str, list[str], str | None]:
        if nth is not None and nth > 1:
            own = {"result": content} if n_rows is None else {"call": {"id": call_id, "name": name, "arguments": arguments}}
            return "repeated_id", [], canonical(own)
        if call_id is None:
            return "no_id", [], None
        if step is None:
            return "circular", [], None
        if name not in schemas:
            return "unknown_tool", [], None
        parsed = parse_arguments(arguments)
        broken = ["no JSON object"] if parsed is None else violations(parsed, schemas[name])
        if broken:
            return "invalid_arguments", broken, None
        if not answered:
            return "no_result", [], None
        return "linked", [], canonical({"call": {"id": call_id, "name": name, "arguments": parsed}, "result": content})

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = zip(*(batch.column(c).to_pylist() for c in ("call_id", "step", "name", "arguments", "content", "_answered", "_nth", "n_rows")),
                         strict=True)
            found = [judge(*v) for v in values]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in inputs[:5]), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.list_(pa.string())), pa.array([f[2] for f in found], pa.string())],
                schema.names)

    schema = T.StructType([*(rows.schema[c] for c in inputs[:5]), T.StructField("status", T.StringType()),
                           T.StructField("violations", T.ArrayType(T.StringType())), T.StructField("message", T.StringType())])
    return rows.mapInArrow(judged, schema)
