"""Format conversations with tool calls as canonical JSON, using only DataFrame operations.

A log has one row per message: `conv_id`, `turn`, `role` and `text`. A `tool_call` row also has a
`call_id`, a `tool`, JSON arguments as its text, and `depends_on`, the ids of the calls whose
results it uses. A `tool` row holds the result of the call with the same `call_id`.

Agents log asynchronously, so results and dependent calls may be out of order. Calls and results
are hash-joined by id and sorted topologically: each result directly follows its call, and each
call follows the results it depends on. Long conversations are split into parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.frames import union_all
from skyledger.llm.columns import null_to_empty
from skyledger.llm.skew import salted_join
from skyledger.llm.tool_schemas import Schema, validate_arguments
from skyledger.operators.joins import join_dimension
from skyledger.workspace import materialize_to_parquet

CALL, RESULT = "tool_call", "tool"
ROLES = ("system", "user", "assistant", CALL, RESULT)
PART_MESSAGES = 1024

_TOOL_COLUMNS = {"call_id": "string", "tool": "string", "depends_on": "array<string>"}
_CALL_KEY = ["conv_id", "call_id"]
_LAST_TURN = 2**63 - 1
_TURN_BLOCK_BITS = 8
_CHECKPOINT_INTERVAL = 6


def link_tool_calls(
    log: DataFrame, schemas: Mapping[str, Schema], part_messages: int = PART_MESSAGES
) -> DataFrame:
    """Link tool calls to their results and return one row per message.

    Output columns: `conv_id`, `part`, `position` within the part, `turn`, `role`, `json` and
    `problems`. `json` is compact, with sorted keys.

    `schemas` maps each tool to the JSON Schema of its arguments. Invalid messages are kept, with
    their errors listed in `problems`: `missing_turn` (sorted last), `unknown_role`,
    `unanswered_call`, `orphan_result`, `repeated_call_id`, `repeated_result`,
    `unknown_dependency`, `cyclic_dependency`, or an argument validation error.

    Conversations are split into parts of about `part_messages` rows, numbered from 0. Rows are
    deduplicated, messages in the same turn are ordered by role and content, null text is treated
    as empty, and rows with a null `conv_id` are dropped. The three tool columns are optional.
    """
    return (
        _build_ordered_parts(log, schemas, part_messages)
        .select("conv_id", "part", F.posexplode("messages").alias("position", "m"))
        .select(
            "conv_id", "part", "position", "m.turn", "m.role", "m.json", "m.problems"
        )
    )


def format_conversations(
    log: DataFrame, schemas: Mapping[str, Schema], part_messages: int = PART_MESSAGES
) -> DataFrame:
    """Return `n_messages`, `n_calls`, distinct `problems` and `json` per `conv_id` and `part`.

    The JSON has the form `{"messages":[...]}` and contains the messages from `link_tool_calls`.
    """
    calls = F.filter("messages.role", lambda role: role == CALL)
    messages_json = F.array_join("messages.json", ",")
    return _build_ordered_parts(log, schemas, part_messages).select(
        "conv_id",
        "part",
        F.size("messages").cast("long").alias("n_messages"),
        F.size(calls).cast("long").alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten("messages.problems"))).alias(
            "problems"
        ),
        F.concat(F.lit('{"messages":['), messages_json, F.lit("]}")).alias("json"),
    )


def _build_ordered_parts(
    log: DataFrame, schemas: Mapping[str, Schema], part_messages: int
) -> DataFrame:
    """Collect each part's sorted `messages`. Links and parts are computed without shuffling text."""
    if part_messages < 1:
        raise ValueError("part_messages must be positive")
    messages = _normalise_messages(log)
    tool_messages = messages.where("call_id IS NOT NULL")
    linked_df = salted_join(
        tool_messages, _build_call_links(tool_messages), _CALL_KEY, "turn", "left"
    ).unionByName(messages.where("call_id IS NULL"), allowMissingColumns=True)
    message = F.struct(
        "anchor",
        F.coalesce(F.array_size("pushed_by"), F.lit(0)).alias("depth"),
        F.coalesce("call_turn", "sort_turn").alias("call_turn"),
        "call_id",
        F.array_position(F.lit(list(ROLES)), F.col("role")).alias("role_order"),
        _to_canonical_json().alias("json"),
        "turn",
        "role",
        _validation_errors(schemas).alias("problems"),
    )
    payload = F.when(F.col("role").isin(CALL, RESULT), F.try_parse_json("text"))
    anchored_df = linked_df.withColumn("anchor", F.coalesce("anchor", "sort_turn"))
    return (
        _with_part(anchored_df, messages, part_messages)
        .withColumn("payload", payload)
        .withColumn("message", message)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_set("message")).alias("messages"))
    )


def _normalise_messages(log: DataFrame) -> DataFrame:
    is_tool_message = F.col("role").isin(CALL, RESULT)
    tool_columns = (
        F.when(is_tool_message, F.col(name) if name in log.columns else None)
        .cast(dtype)
        .alias(name)
        for name, dtype in _TOOL_COLUMNS.items()
    )
    return (
        log.where("conv_id IS NOT NULL")
        .select(
            "conv_id",
            F.col("turn").cast("long"),
            "role",
            null_to_empty("text"),
            *tool_columns,
        )
        .withColumn("sort_turn", F.coalesce("turn", F.lit(_LAST_TURN)))
    )


def _build_call_links(tool_messages: DataFrame) -> DataFrame:
    """Return the sort position, `n_calls` and `n_results` for each call id that has a call row."""
    row_hash = F.xxhash64("turn", "tool", "text").alias("row_hash")
    metadata = tool_messages.select(
        *_CALL_KEY, "role", "sort_turn", "depends_on", row_hash
    )
    metadata = materialize_to_parquet(metadata.distinct(), "tool-rows")
    results_by_call = metadata.where(F.col("role") == RESULT).groupBy(*_CALL_KEY)
    result_counts = results_by_call.agg(F.count("*").alias("n_results")).hint(
        "shuffle_hash"
    )
    return _schedule_calls(metadata.where(F.col("role") == CALL)).join(
        result_counts, _CALL_KEY, "left"
    )


def _schedule_calls(calls: DataFrame) -> DataFrame:
    """Compute each call's effective turn (`anchor`) and the call chain that moved it (`pushed_by`).

    Calls sort by anchor, then by chain length. Each pass moves calls after their dependencies until
    the order converges; an already ordered log converges in one pass. A move whose chain includes
    the call itself indicates a cycle and is skipped.

    Converged conversations leave the working set at exponentially growing intervals, so one long
    chain doesn't force every pass to scan all calls.
    """
    positions = materialize_to_parquet(
        calls.groupBy(*_CALL_KEY)
        .agg(F.min("sort_turn").alias("call_turn"), F.count("*").alias("n_calls"))
        .withColumns(
            {"anchor": F.col("call_turn"), "pushed_by": F.array().cast("array<string>")}
        ),
        "calls",
    )
    dependencies = (
        calls.select(*_CALL_KEY, F.explode("depends_on").alias("needed"))
        .dropna()
        .distinct()
    )
    dependencies = materialize_to_parquet(dependencies, "dependencies")
    converged_dfs = []
    for n_passes in count(1):
        checked_df = materialize_to_parquet(
            _with_dependency_shifts(positions, dependencies), "calls"
        )
        calls_to_move = checked_df.where("push IS NOT NULL")
        if calls_to_move.isEmpty():
            break
        if n_passes == _CHECKPOINT_INTERVAL ** len(converged_dfs):
            active_conv_ids = calls_to_move.select("conv_id").distinct()
            converged_dfs.append(
                join_dimension(checked_df, active_conv_ids, ["conv_id"], "left_anti")
            )
            checked_df, dependencies = (
                materialize_to_parquet(
                    join_dimension(df, active_conv_ids, ["conv_id"], "left_semi"),
                    "moving",
                )
                for df in (checked_df, dependencies)
            )
        positions = checked_df.withColumns(
            {name: F.coalesce(f"push.{name}", name) for name in ("anchor", "pushed_by")}
        ).select(*positions.columns)
    return union_all([*converged_dfs, checked_df]).drop("push")


def _with_dependency_shifts(positions: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Add `push`, the new position of each call that must move, and flag invalid dependencies."""
    next_position = F.struct(
        "anchor",
        (F.size("pushed_by") + 1).alias("depth"),
        F.array_append("pushed_by", F.col("call_id")).alias("pushed_by"),
    )
    candidates = positions.select(
        "conv_id", F.col("call_id").alias("needed"), next_position.alias("behind")
    )
    in_cycle = F.array_contains("behind.pushed_by", F.col("call_id"))
    constraints = (
        salted_join(dependencies, candidates, ["conv_id", "needed"], "call_id", "left")
        .groupBy(*_CALL_KEY)
        .agg(
            F.max(F.when(~in_cycle, F.col("behind"))).alias("push"),
            F.bool_or(in_cycle).alias("in_cycle"),
            F.bool_or(F.col("behind").isNull()).alias("needs_unknown"),
        )
    )
    must_move = F.struct("push.anchor", "push.depth") > F.struct(
        "anchor", F.size("pushed_by").alias("depth")
    )
    return positions.join(constraints, _CALL_KEY, "left").withColumn(
        "push", F.when(must_move, F.col("push"))
    )


def _to_canonical_json() -> Column:
    """Serialise a message as JSON. Fields are listed alphabetically; variants sort their own keys."""
    role, text = F.col("role"), F.col("text")
    payload = F.coalesce("payload", text.cast("variant"))
    call = F.struct(
        payload.alias("arguments"),
        F.col("call_id").alias("id"),
        F.col("tool").alias("name"),
    )
    call_message = F.struct(
        F.lit("assistant").alias("role"), F.array(call).alias("tool_calls")
    )
    result_message = F.struct(
        payload.alias("content"), role, F.col("call_id").alias("tool_call_id")
    )
    json_options = {"ignoreNullFields": "false"}
    return (
        F.when(role == CALL, F.to_json(call_message, json_options))
        .when(role == RESULT, F.to_json(result_message, json_options))
        .otherwise(F.to_json(F.struct(text.alias("content"), role), json_options))
    )


def _validation_errors(schemas: Mapping[str, Schema]) -> Column:
    is_call = F.col("role") == CALL
    is_result = F.col("role") == RESULT
    conditions = {
        "missing_turn": F.col("turn").isNull(),
        "unknown_role": F.col("role").isNull() | ~F.col("role").isin(*ROLES),
        "unanswered_call": is_call & F.col("n_results").isNull(),
        "orphan_result": is_result & F.col("n_calls").isNull(),
        "repeated_call_id": is_call & (F.col("n_calls") > 1),
        "repeated_result": is_result & (F.col("n_results") > 1),
        "unknown_dependency": is_call & F.col("needs_unknown"),
        "cyclic_dependency": is_call & F.col("in_cycle"),
    }
    message_errors = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
    argument_errors = F.when(
        is_call, validate_arguments(F.col("tool"), F.col("payload"), schemas)
    )
    return F.concat(message_errors, F.coalesce(argument_errors, F.array()))


def _with_part(
    anchored_df: DataFrame, messages: DataFrame, part_messages: int
) -> DataFrame:
    """Assign each message a `part` based on the number of rows logged before its anchor turn.

    Running counts are computed within blocks of turns and across blocks, and only turns that extend
    past the first part are joined back. A turn larger than one part is hashed across several parts.
    """
    size, row_offset = F.col("size"), F.col("before")

    def count_preceding_rows(order_col: str, *partition_cols: str) -> Column:
        return (
            F.sum(size).over(
                Window.partitionBy("conv_id", *partition_cols).orderBy(order_col)
            )
            - size
        )

    messages_with_block = messages.withColumn(
        "block", F.shiftright("sort_turn", _TURN_BLOCK_BITS)
    )
    overflow_blocks = (
        messages_with_block.groupBy("conv_id", "block")
        .agg(F.count("*").alias("size"))
        .withColumn("before", count_preceding_rows("block"))
        .where(row_offset + size > part_messages)
        .drop("size")
    )
    overflow_turns = (
        messages_with_block.groupBy(
            "conv_id", "block", F.col("sort_turn").alias("anchor")
        )
        .agg(F.count("*").alias("size"))
        .join(overflow_blocks, ["conv_id", "block"])
        .select(
            "conv_id",
            "anchor",
            size,
            (row_offset + count_preceding_rows("anchor", "block")).alias("before"),
        )
    )
    should_split = (size > part_messages) & F.col("call_id").isNull()
    position = row_offset + F.when(
        should_split, F.pmod(F.xxhash64("text"), size)
    ).otherwise(0)
    overflow_turns = materialize_to_parquet(overflow_turns, "turns")
    joined_df = join_dimension(
        anchored_df, overflow_turns, ["conv_id", "anchor"], "left"
    )
    return joined_df.withColumn("part", F.zeroifnull(F.floor(position / part_messages)))
