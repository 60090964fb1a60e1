"""Tests for conversation repair, checked against exhaustive search on synthetic conversations."""

import random
from itertools import batched, product

import pytest

from tabloom.llm import conversations
from tabloom.llm.conversation_repair import (
    repair_conversations,
    repair_report,
    explode_repaired_turns,
)
from tabloom.llm.conversations import chunk_conversations
from tabloom.llm.edit_paths import START, EditCosts, EditGraph, resolve_boundary_states
from tabloom.llm.jobs import repaired_conversations
from tabloom.session import create_local_dataframe
from tests.llm import plain_conversations as plain
from tests.llm.support import with_passthrough_columns

TURN_KINDS = [*product("suat", [None, "truncated"]), ("u", "blank")]

EDGE_CASE_TURNS = [
    (1, None, None, None),
    (1, None, "user", "First, as it has no number."),
    (1, 4, "assistant", ""),
    (2, 0, "user", "Twice the same row."),
    (2, 0, "user", "Twice the same row."),
    (2, 0, "assistant", "A tie on the turn number!\n\x0b"),
    (2, 9, "tool", "naïve 😀 \x00"),
    (3, 0, "system", "Nothing but a system turn."),
    (4, 0, "user", " \t\n\x0b\x0c\r"),
    (4, 1, "user", " \t\n\x0b\x0c\r"),
    (5, 0, "user", " "),
    (None, 1, "assistant", "No conversation id?"),
    (6, 0, "user", "very long " * 600_000),
    (6, 1, "assistant", "Indeed."),
    (6, 2, "user", "very long " * 600_000),
]


def random_turns(seed, conv_id, count):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", None]
    texts = [
        f"Text {i}{suffix}" for i in range(count // 3 + 1) for suffix in (".", "? ", "")
    ] + ["", None]
    return [
        (conv_id, rng.randrange(2 * count), rng.choice(roles), rng.choice(texts))
        for _ in range(count)
    ]


def solve(rows, start=START, end=None):
    graph = EditGraph(rows, EditCosts())
    weight = graph.lightest(end)[start]
    return graph.cost(weight), graph.audit(weight)


def test_shortest_edit_path_matches_brute_force():
    rng = random.Random(0)
    short_sequences = [
        rows for size in range(3) for rows in product(TURN_KINDS, repeat=size)
    ]
    for rows in [*short_sequences, *(rng.choices(TURN_KINDS, k=3) for _ in range(25))]:
        assert (
            solve(rows)
            == plain.brute_force_best_edits(rows)
            == plain.search_best_edits(rows)[:2]
        )


@pytest.mark.parametrize("piece_turns", [1, 2, 7, 40])
def test_chunked_repair_matches_unchunked_repair(piece_turns):
    rng = random.Random(piece_turns)
    for _ in range(60):
        rows = rng.choices(TURN_KINDS, k=rng.randrange(1, 30))
        chunks = list(batched(rows, piece_turns))
        transitions = [
            EditGraph(chunk, EditCosts()).crossings(i == len(chunks))
            for i, chunk in enumerate(chunks, 1)
        ]
        costs, audits = zip(
            *(
                solve(chunk, *states)
                for chunk, states in zip(chunks, resolve_boundary_states(transitions))
            )
        )
        assert (sum(costs), "".join(audits)) == plain.search_best_edits(rows)[:2]


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello?"),
        ("user", "Still there"),
    ]
    turns_df = create_local_dataframe(
        spark,
        [(1, 2 * turn, *row) for turn, row in enumerate(messages)],
        plain.TURNS_SCHEMA,
    )
    repairs_df = repair_conversations(turns_df)
    assert repair_report(repairs_df).first()[1:-1] == (4, 0, 1, 1, 3, 8, "KKDIKR")
    assert [
        row[2:] for row in explode_repaired_turns(repairs_df).orderBy("turn").collect()
    ] == [
        ("system", "Be brief.", "K", 0),
        ("user", "Hi!", "K", 2),
        ("assistant", "", "I", None),
        ("user", "Hello?", "K", 6),
        ("assistant", "Still there", "R", 8),
    ]
    assert (
        repair_conversations(turns_df, EditCosts(rerole=9, insert=1, delete=1))
        .first()
        .audit
        == "KDDKDI"
    )


@pytest.mark.parametrize("piece_turns", [4, 1024])
def test_repair_matches_reference_on_edge_case_and_random_conversations(
    spark, many_partitions, piece_turns
):
    rows = [
        *EDGE_CASE_TURNS,
        *(row for size in range(1, 60) for row in random_turns(size, 100 + size, size)),
    ]
    turns_df = with_passthrough_columns(
        create_local_dataframe(spark, rows, plain.TURNS_SCHEMA),
        "piece",
        "turns",
        "rows",
        "load",
        "cost",
        "audit",
    )
    repairs_df = repair_conversations(turns_df, piece_turns=piece_turns)
    expected = plain.group_by_conversation(rows)
    assert {row[0]: row[1:] for row in repair_report(repairs_df).collect()} == {
        conv_id: plain.expected_repair_summary(turns)
        for conv_id, turns in expected.items()
    }
    repaired = plain.group_by_conversation(
        row[:4] for row in explode_repaired_turns(repairs_df).collect()
    )
    for conv_id, turns in expected.items():
        assert [
            turn[1:] for turn in repaired.get(conv_id, [])
        ] == plain.reference_repair(turns)[2]


def test_skewed_conversation_is_chunked_even_if_rows_are_identical(
    spark, many_partitions
):
    turns_df = spark.range(15_000).selectExpr(
        "IF(id % 3 = 0, -1, id) conv_id", "0 turn", "'user' role", "'Hi.' text"
    )
    chunk_sizes_df = (
        chunk_conversations(turns_df)
        .where("conv_id = -1")
        .selectExpr("piece", "size(turns)", "is_last")
    )
    assert sorted(chunk_sizes_df.collect()) == [
        *((1024 * i, 1024, False) for i in range(4)),
        (4096, 904, True),
    ]
    assert (
        repair_report(repair_conversations(turns_df))
        .where("conv_id = -1")
        .first()
        .audit
        == "K" + "D" * 4999 + "I"
    )


def test_chunks_respect_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_BYTES", 3000)
    turns_df = spark.range(9).selectExpr(
        "0 AS conv_id", "id AS turn", "'user' AS role", "repeat('x', 996) AS text"
    )
    assert sorted(row.piece for row in chunk_conversations(turns_df).collect()) == [
        0,
        3,
        6,
    ]


def test_empty_input_returns_empty_results(spark):
    repairs_df = repair_conversations(
        create_local_dataframe(spark, [], plain.TURNS_SCHEMA)
    )
    assert (
        repair_report(repairs_df).collect()
        == explode_repaired_turns(repairs_df).collect()
        == []
    )


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)


def test_repaired_sample_conversations_have_valid_role_sequences(spark, small_dir):
    repaired = plain.group_by_conversation(
        row[:4] for row in repaired_conversations(spark, small_dir).collect()
    )
    assert repaired and all(
        plain.VALID_ROLE_SEQUENCE.fullmatch("".join(role[0] for _, role, _ in turns))
        for turns in repaired.values()
    )
