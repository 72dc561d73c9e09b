"""Format tool-calling conversations as training data using only Spark SQL.

Tool results are logged in arrival order. This module joins each result to its call on the call ID
and moves it directly after the message that issued the call. A message's calls, and therefore their
results, are topologically sorted by their dependencies. Arguments are validated against the tool's
schema, and the output is serialised as canonical JSON: sorted keys, no whitespace, and numbers in
their shortest form.

Joins are keyed on conversation and call ID, and transcripts are split into parts and sections of
bounded size, so very long conversations and very large turns are distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.llm.json_schema import SCHEMA_TYPE, max_depth_sql, violations_sql
from wardpulse.llm.shuffles import stored
from wardpulse.operators.joins import broadcast_if_small
from wardpulse.sources.scratch import materialise

CALL_TYPE = "struct<id: string, name: string, arguments: string, after: array<string>>"
MESSAGE_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, "
    f"tool_calls array<{CALL_TYPE}>, tool_call_id string"
)

TURNS_PER_PART = 1024
ROWS_PER_SECTION = 4096

# Topologically sort a message's calls (Kahn's algorithm). Each pass emits, in input order, the
# calls with no pending dependencies. Any calls left at the end are in a cycle or depend on one.
_WAITS = "nvl(arrays_overlap(call.after, state.open.id), false)"
_ORDERED_CALLS = f"""aggregate(
    calls,
    named_struct('done', slice(calls, 1, 0), 'open', calls),
    (state, pass) -> if(size(state.open) = 0, state, named_struct(
        'done', concat(state.done, filter(state.open, call -> NOT {_WAITS})),
        'open', filter(state.open, call -> {_WAITS}))))"""

# Fields are listed in sorted order. The variant type sorts the argument keys automatically.
_CANONICAL_JSON = """to_json(named_struct(
    'content', nvl(text, ''),
    'role', role,
    'tool_call_id', tool_call_id,
    'tool_calls', if(size(calls) > 0, transform(calls, call -> named_struct(
        'arguments', nvl(try_parse_json(call.arguments), cast(call.arguments AS variant)),
        'id', call.id,
        'name', call.name)), NULL)
), map('ignoreNullFields', 'true'))"""


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link tool results to their calls, validate the calls and serialise each message as JSON.

    ``messages`` follows ``MESSAGE_SCHEMA``: a call's ``after`` lists its dependencies, and a
    message with a ``tool_call_id`` is a tool result. ``tools`` holds each tool's ``name`` and the
    JSON schema of its ``parameters``, which is enforced at every nesting level. The output has each
    message's ``json`` and position (``conv_id``, ``turn``, ``place``). A message is at place 0 of
    its turn, and its results follow from place 1.

    Invalid messages are not dropped. Errors are reported in ``problems`` on a row of the same turn,
    whose ``json`` may be null. A result keeps its original position if it has no matching call or
    its call has multiple results. A reused ID resolves to its first call. Calls in a cycle are
    sorted last. Arguments that are not valid JSON are kept as a string. Null text becomes an empty
    string, other nulls are omitted from the JSON, and a null ``conv_id`` is treated as a regular
    conversation. Duplicate input rows do not count as ID reuse; they produce duplicate output rows,
    which ``build_transcripts`` deduplicates.

    Only IDs and errors are materialised, and only results are shuffled. ``messages`` is therefore
    scanned more than once and must be deterministic.
    """
    with_sorted_calls = (
        messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
        .withColumn("calls", F.expr("array_compact(nvl(tool_calls, array()))"))
        .withColumn(
            "message", F.expr("xxhash64(turn, nvl(role, ''), nvl(text, ''), calls)")
        )
        # Wrap the sort in a generator so Spark does not re-evaluate it at every reference.
        .select("*", F.expr(f"inline(array({_ORDERED_CALLS}))"))
        .withColumn("calls", F.concat("done", "open"))
    )
    calls = stored(_validate_calls(with_sorted_calls, tools), "calls")
    result_messages = with_sorted_calls.filter("tool_call_id IS NOT NULL")
    call_index = stored(_build_call_index(calls, result_messages), "ledger")

    chat_messages = with_sorted_calls.filter("tool_call_id IS NULL").selectExpr(
        "conv_id",
        "turn",
        "0 AS place",
        f"{_CANONICAL_JSON} AS json",
        "cast(array() AS array<string>) AS problems",
    )
    results = result_messages.selectExpr(
        "conv_id", "turn", "tool_call_id", f"{_CANONICAL_JSON} AS json"
    )
    results = _join_call_index(results, "tool_call_id", call_index).selectExpr(
        "conv_id",
        "if(issued IS NULL OR several_results, turn, issued.turn)",
        "if(issued IS NULL OR several_results, 0, issued.place)",
        "json",
        "if(turn < issued.turn, array(tool_call_id || ': result_before_call'), array())",
    )
    errors = _find_call_errors(calls, call_index).selectExpr(
        "conv_id", "turn", "place", "NULL", "array(concat_ws(': ', id, problem))"
    )
    return chat_messages.union(results).union(errors)


def build_transcripts(
    linked_messages: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    rows_per_section: int = ROWS_PER_SECTION,
) -> DataFrame:
    """Return ``n_messages``, ``problems`` and ``transcript`` per conversation part and section.

    The transcript is a JSON object whose ``messages`` are sorted by turn, place and JSON, and
    deduplicated on the same key. A part has only section 0 unless it exceeds ``rows_per_section``
    distinct rows, for example when many chats are logged under one ID. It is then split at turn
    boundaries into sections with increasing numbers; a single turn is split only if it has at least
    twice that many rows. A message with a null turn cannot be positioned, so it gets its own row
    with a null part.
    """
    if turns_per_part < 1 or rows_per_section < 1:
        raise ValueError("turns_per_part and rows_per_section must be positive")
    rows = linked_messages.select(
        "conv_id", "turn", "place", "json", "problems"
    ).withColumns(
        {
            "part": F.floor(F.col("turn") / turns_per_part),
            "row": F.xxhash64("json", "problems"),
        }
    )
    boundaries = broadcast_if_small(
        materialise(_compute_section_boundaries(rows, rows_per_section))
    )
    sorted_messages_sql = (
        "array_compact(sort_array(collect_set(struct(turn, place, json))).json)"
    )
    return (
        rows.join(
            boundaries, F.expr("conv_id <=> cut_conv_id AND turn = cut_turn"), "left"
        )
        .groupBy(
            "conv_id",
            "part",
            F.expr("nvl(first_section + pmod(row, n_sections), 0)").alias("section"),
            F.expr("if(turn IS NULL, row, NULL)").alias("stray"),
        )
        .agg(
            F.expr(sorted_messages_sql).alias("messages"),
            F.sort_array(F.flatten(F.collect_set("problems"))).alias("problems"),
        )
        .selectExpr(
            "conv_id",
            "part",
            "bigint(size(messages)) AS n_messages",
            "problems",
            """'{"messages":[' || array_join(messages, ',') || ']}' AS transcript""",
            "section",
        )
    )


def _compute_section_boundaries(rows: DataFrame, max_rows: int) -> DataFrame:
    """Return ``first_section`` and ``n_sections`` per turn for parts that exceed ``max_rows``."""
    oversized_parts = materialise(
        rows.groupBy(
            F.col("conv_id").alias("crowded_id"), F.col("part").alias("crowded_part")
        )
        .count()
        .filter(F.col("count") > max_rows)
    )
    join_condition = F.expr("conv_id <=> crowded_id AND part = crowded_part")
    running_count = F.sum("count").over(
        Window.partitionBy("conv_id", "part").orderBy("turn")
    )
    return (
        rows.join(broadcast_if_small(oversized_parts), join_condition, "semi")
        .groupBy("conv_id", "part", "turn")
        .agg(F.count_distinct("row").alias("count"))
        .withColumn("before", running_count - F.col("count"))
        .selectExpr(
            "conv_id AS cut_conv_id",
            "turn AS cut_turn",
            f"before div {max_rows} AS first_section",
            f"greatest(count div {max_rows}, 1) AS n_sections",
        )
    )


def _validate_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Validate each call in isolation; return its position, ``id``, ``after`` and ``problems``."""
    schema = F.expr(f"try_cast(try_parse_json(parameters) AS {SCHEMA_TYPE})")
    max_depth = F.expr(max_depth_sql("parameters"))
    known_tools = broadcast_if_small(
        tools.groupBy("name").agg(
            F.max("parameters").alias("parameters"), F.lit(1).alias("known")
        )
    )
    errors_sql = f"""array_compact(concat(
        array(if(id IS NULL, 'missing_id', NULL),
              if(place > free, 'dependency_cycle', NULL),
              if(known IS NULL, 'unknown_tool', NULL)),
        if(parsed IS NULL, array('malformed_arguments'),
           {violations_sql("parsed", "schema", "levels")})))"""
    message_keys = ("conv_id", "turn", "message")
    return (
        messages.selectExpr(
            *message_keys, "size(done) AS free", "posexplode(calls) AS (number, call)"
        )
        .selectExpr(*message_keys, "free", "number + 1 AS place", "call.*")
        .join(
            known_tools.withColumns({"schema": schema, "levels": max_depth}),
            "name",
            "left",
        )
        .withColumn("parsed", F.try_parse_json("arguments"))
        .selectExpr(*message_keys, "place", "id", "after", f"{errors_sql} AS problems")
    )


def _build_call_index(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first ``issued`` position and usage flags per conversation and call ID.

    Multiple uses are detected by comparing min and max hashes, which avoids a deduplication pass.
    """

    def has_multiple_uses(predicate: str) -> Column:
        hash_sql = f"if({predicate}, xxhash64(message, place), NULL)"
        return F.expr(f"nvl(min({hash_sql}) < max({hash_sql}), false)")

    result_refs = results.selectExpr(
        "conv_id", "tool_call_id", "turn", "NULL", "message"
    )
    return (
        calls.filter("id IS NOT NULL")
        .select("conv_id", "id", "turn", "place", "message")
        .union(result_refs)
        .groupBy("conv_id", "id")
        .agg(
            F.expr("min(struct(turn, place)) FILTER (WHERE place > 0)").alias("issued"),
            F.min("turn").alias("first_turn"),
            has_multiple_uses("place > 0").alias("reused"),
            F.expr("any(place IS NULL)").alias("answered"),
            has_multiple_uses("place IS NULL").alias("several_results"),
        )
    )


def _join_call_index(
    rows: DataFrame, call_id_col: str, call_index: DataFrame
) -> DataFrame:
    """Hash-join rows to the call index. Its join key is unique, so the join cannot fan out."""
    entries = call_index.withColumnsRenamed(
        {"conv_id": "entry_conv_id", "id": "entry_id"}
    )
    join_condition = F.expr(f"conv_id <=> entry_conv_id AND {call_id_col} = entry_id")
    return rows.join(entries.hint("shuffle_hash"), join_condition, "left")


def _find_call_errors(calls: DataFrame, call_index: DataFrame) -> DataFrame:
    """Return one row per error: ``conv_id``, ``turn``, ``place``, call ``id`` and ``problem``."""
    validation_errors = calls.selectExpr(
        "conv_id", "turn", "place", "id", "explode(problems) AS problem"
    )
    dependencies = calls.withColumn("need", F.explode(F.array_compact("after")))
    dependency_errors = (
        _join_call_index(dependencies, "need", call_index)
        .filter("issued IS NULL OR issued.turn > turn")
        .selectExpr("conv_id", "turn", "place", "id", "'unknown_dependency ' || need")
    )
    link_errors = call_index.selectExpr(
        "conv_id",
        "if(issued IS NULL, first_turn, issued.turn)",
        "nvl(issued.place, 0)",
        "id",
        """explode(array(
            CASE WHEN issued IS NULL THEN 'result_without_call' WHEN reused THEN 'reused_id' END,
            CASE WHEN NOT answered THEN 'no_result' WHEN several_results THEN 'several_results' END
        ))""",
    )
    return (
        validation_errors.union(dependency_errors)
        .union(link_errors)
        .filter("problem IS NOT NULL")
    )
