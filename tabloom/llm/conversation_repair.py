"""Repair conversations with blank, duplicate, truncated or out-of-order turns.

Column expressions detect the faults and assemble the repaired turns. Only each row's role initial and fault are passed
to the search in ``edit_paths``. The chunks of a long conversation are searched in parallel for every possible start and
end state, and only those small per-chunk summaries are combined in a single task.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    greatest,
    left,
    lit,
    posexplode,
    rtrim,
    sha2,
    struct,
    transform,
    try_add,
    try_subtract,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabloom.llm.conversations import (
    PIECE_KEY,
    PIECE_TURNS,
    chunk_conversations,
    is_single_chunk,
    aggregate_by_conversation,
)
from tabloom.llm.edit_paths import (
    START,
    EditCosts,
    EditGraph,
    Row,
    resolve_boundary_states,
)
from tabloom.operators.lookup import attach, join_null_safe
from tabloom.session import materialize

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

# Allowed pairs of consecutive roles, by initial.
VALID_ROLE_PAIRS = ("su", "ua", "au")

TRANSITIONS_SCHEMA = "array<struct<start: int, end: int, weight: long>>"
PATH_SCHEMA = "struct<cost: long, audit: string, steps: array<struct<edit: string, source: int, role: string>>>"


def _role_initial(turn: Column) -> Column:
    return left(turn.role, lit(1))


def _detect_faults(chunks: DataFrame, duplicate_indices: Column) -> DataFrame:
    """Add ``rows`` with each turn's role initial and first fault.

    ``duplicate_indices`` holds the positions of turns that already appear in an earlier chunk.
    """

    def classify_turn(turn: Column, index: Column) -> Column:
        trimmed = rtrim(turn.text, lit(WHITE_SPACE))
        is_duplicate = (
            array_position("said", get("said", index)) <= index
        ) | array_contains(duplicate_indices, index)
        is_complete = greatest(
            *(trimmed.endswith(punctuation) for punctuation in SENTENCE_ENDS)
        )
        fault = (
            when(trimmed == "", "blank")
            .when(is_duplicate, "duplicate")
            .when(~is_complete, "truncated")
        )
        return struct(_role_initial(turn).alias("initial"), fault.alias("fault"))

    dedup_keys = transform("turns", lambda turn: struct(turn.text, turn.role))
    return (
        chunks.withColumn("said", dedup_keys)
        .withColumn("rows", transform("turns", classify_turn))
        .drop("said")
    )


def _as_rows(chunk: list[dict]) -> tuple[Row, ...]:
    return tuple((row["initial"], row["fault"]) for row in chunk)


def _find_cross_chunk_duplicates(chunks: DataFrame) -> DataFrame:
    dedup_keys = ["conv_id", "role", "digest"]
    hashed_turns = materialize(
        chunks.select(*PIECE_KEY, posexplode("turns").alias("at", "turn")).select(
            *PIECE_KEY, "at", "turn.role", unhex(sha2("turn.text", 256)).alias("digest")
        )
    )
    chunk_ranges = hashed_turns.groupBy(*dedup_keys).agg(
        F.min("piece").alias("first"), F.max("piece").alias("last")
    )
    duplicates = attach(
        hashed_turns, chunk_ranges.where("first < last"), dedup_keys, "inner"
    ).where("piece > first")
    return duplicates.groupBy(*PIECE_KEY).agg(collect_list("at").alias("said_before"))


def _compute_boundary_states(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each chunk's ``start`` and ``end`` state on its conversation's minimum-cost path."""
    arrow_type = to_arrow_type(DataType.fromDDL(TRANSITIONS_SCHEMA))

    @arrow_udf(TRANSITIONS_SCHEMA)
    def compute_transitions(rows: pa.Array, is_last: pa.Array) -> pa.Array:
        inputs = zip(rows, is_last.to_pylist())
        return pa.array(
            [
                EditGraph(_as_rows(chunk.as_py()), costs).crossings(last)
                for chunk, last in inputs
            ],
            arrow_type,
        )

    def resolve_states(group: pa.Table) -> pa.Table:
        group = group.sort_by("piece")
        start, end = zip(
            *resolve_boundary_states(
                [
                    [tuple(t.values()) for t in transitions.as_py()]
                    for transitions in group["crossings"]
                ]
            )
        )
        states = {
            "start": pa.array(start, pa.int32()),
            "end": pa.array(end, pa.int32()),
        }
        return pa.table(
            {"conv_id": group["conv_id"], "piece": group["piece"], **states}
        )

    schema = chunks.selectExpr(*PIECE_KEY, "0 AS start", "0 AS end").schema.toNullable()
    chunk_transitions = chunks.select(
        *PIECE_KEY, compute_transitions("rows", "is_last").alias("crossings")
    )
    return chunk_transitions.groupBy("conv_id").applyInArrow(
        lambda group: resolve_states(group), schema
    )


def _add_chunk_context(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Detect faults in the chunks of long conversations, and add each chunk's ``previous`` turn and boundary states."""
    with_duplicates = join_null_safe(
        chunks, _find_cross_chunk_duplicates(chunks), PIECE_KEY
    )
    with_faults = materialize(
        _detect_faults(with_duplicates, col("said_before")).drop("said_before")
    )
    last_turn = element_at("turns", -1).withField("text", lit("")).alias("previous")
    previous_turns = chunks.select(
        "conv_id", expr("piece + size(turns) AS piece"), last_turn
    )
    return attach(
        with_faults,
        join_null_safe(
            _compute_boundary_states(with_faults, costs), previous_turns, PIECE_KEY
        ),
        PIECE_KEY,
    )


def _min_cost_path(costs: EditCosts) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(PATH_SCHEMA))

    @arrow_udf(PATH_SCHEMA)
    def find_best_path(rows: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
        # Memoize, since most conversations in a batch share their role and fault sequence with others.
        @cache
        def solve(
            chunk: tuple[Row, ...], start_state: int, end_state: int | None
        ) -> tuple:
            graph = EditGraph(chunk, costs)
            weight = graph.lightest(end_state)[start_state]
            return (
                graph.cost(weight),
                graph.audit(weight),
                list(graph.replay(graph.audit(weight), start_state)),
            )

        chunks = (_as_rows(chunk.as_py()) for chunk in rows)
        return pa.array(
            list(map(solve, chunks, start.to_pylist(), end.to_pylist())), arrow_type
        )

    return find_best_path("rows", "start", "end")


def _repaired_turn(step: Column) -> Column:
    source = get("turns", step.source)
    role = coalesce(step.role, source.role)
    text = coalesce(source.text, lit(""))
    return struct(
        source.turn.alias("turn"),
        role.alias("role"),
        text.alias("text"),
        step.edit.alias("edit"),
    )


def _apply_edits(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    def sum_over_adjacent_turns(metric_fn) -> Column:
        values = zip_with(concat(array("previous"), "turns"), "turns", metric_fn)
        return aggregate(array_compact(values), lit(0).cast("long"), try_add)

    def gap_size(previous: Column, current: Column) -> Column:
        return when(
            current.turn > previous.turn, try_subtract(current.turn - 1, previous.turn)
        )

    def is_illegal_pair(previous: Column, current: Column) -> Column:
        return (
            ~concat(_role_initial(previous), _role_initial(current)).isin(
                *VALID_ROLE_PAIRS
            )
        ).cast("int")

    return chunks.withColumn("path", _min_cost_path(costs)).select(
        *PIECE_KEY,
        "is_last",
        sum_over_adjacent_turns(gap_size).alias("gaps"),
        *(
            expr(f"bigint(size(filter(rows, row -> row.fault = '{fault}'))) AS {fault}")
            for fault in FAULTS
        ),
        sum_over_adjacent_turns(is_illegal_pair).alias("illegal"),
        "path.cost",
        "path.audit",
        transform("path.steps", _repaired_turn).alias("turns"),
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_turns: int = PIECE_TURNS
) -> DataFrame:
    """Apply minimum-cost edits so each conversation is empty or has an optional system turn and user-assistant pairs.

    Roles are identified by their initial. A row's fault is the first that applies of ``blank`` (whitespace only),
    ``duplicate`` (the same role and text appear earlier in the conversation) and ``truncated`` (does not end in one of
    ``.!?``). Blank and duplicate rows are always deleted. The edits are Keep, Rerole, Delete and Insert (of an empty
    turn), and ``audit`` is the sequence of their initials. Cost ties go to the audit that sorts first in ASCII order.

    Returns one row per chunk (see ``chunk_conversations``, which also covers nulls, ties, duplicate rows and extra
    columns) with the fault counts, ``gaps`` (skipped turn numbers), ``illegal`` (invalid adjacent role pairs), ``cost``,
    ``audit`` and the repaired ``turns``, each with its ``edit`` and original turn number. Text is never truncated,
    chunking does not affect the repair, and empty input produces empty output.
    """
    chunks = chunk_conversations(turns, piece_turns)
    default_context = {
        "previous": lit(None).cast(chunks.schema["turns"].dataType.elementType),
        "start": lit(START),
        "end": lit(None).cast("int"),
    }
    short_repairs = _apply_edits(
        _detect_faults(
            chunks.where(is_single_chunk()), array().cast("array<int>")
        ).withColumns(default_context),
        costs,
    )
    long_chunks = chunks.where(~is_single_chunk())
    return (
        short_repairs
        if long_chunks.isEmpty()
        else short_repairs.unionByName(
            _apply_edits(_add_chunk_context(long_chunks, costs), costs)
        )
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode repairs to one row per turn. ``turn`` increases within a conversation; the original is ``source_turn``."""
    # Repair at most doubles a chunk's length, so doubling its offset avoids collisions with earlier turn numbers.
    return repairs.select(
        *PIECE_KEY, posexplode("turns").alias("at", "kept")
    ).selectExpr(
        "conv_id",
        "2 * piece + at AS turn",
        "kept.role",
        "kept.text",
        "kept.edit",
        "kept.turn AS source_turn",
    )


def repair_report(repairs: DataFrame) -> DataFrame:
    """Report each conversation's counts, audit, and the SHA-256 of its repaired turns as ``role:text`` lines."""
    lines = array_join(
        transform("turns", lambda turn: concat_ws(":", turn.role, turn.text)), "\n"
    )
    counts = {name: col(name) for name in COUNT_COLUMNS}
    return aggregate_by_conversation(
        repairs,
        counts,
        {"repaired_sha256": lines},
        {"audit": col("audit")},
        separator="\n",
    )
