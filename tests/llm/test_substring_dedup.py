"""Tests for substring deduplication, checked against reference SQL that compares all word windows."""

import random

import pytest

from tabloom.llm import jobs, sql, substring_dedup
from tabloom.llm.substring_dedup import remove_repeated_substrings
from tabloom.operators import lookup
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    passthrough_columns_unchanged,
    documents,
    random_text,
    run_sql,
    with_passthrough_columns,
    write_table,
)


@pytest.fixture(params=["broadcast", "sharded", "salted"])
def plan(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(substring_dedup, "BROADCAST_PASSAGES", -1)
    if request.param == "salted":
        monkeypatch.setattr(substring_dedup, "HOT_PASSAGES", 2)
        monkeypatch.setattr(substring_dedup, "SHARD_PASSAGES", 2)
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)


def documents_with_duplicates():
    """Build rows with overlapping excerpts of one text, 19- to 21-word repeats, periodic texts and a long document."""
    rng = random.Random(4)
    source_words = random_text(0, 200).split()
    excerpts = (
        "\n ".join(source_words[rng.randrange(150) :][: rng.randrange(15, 60)])
        for _ in range(60)
    )
    texts = [
        f" {random_text(10 + n, n % 9)} {excerpt}\t{random_text(100 + n, n % 5)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        f"{random_text(num_words, num_words)} between {random_text(num_words, num_words)}"
        for num_words in (19, 20, 21)
    ]
    texts += [
        "a " * 20,
        "b " * 21,
        "c d e " * 30,
        random_text(1, 3000, vocabulary=2),
        f"{random_text(2, 20_000)} {texts[5]}",
    ]
    return [
        *zip(rng.sample(range(-50, 500), len(texts)), texts),
        *EDGE_CASE_ROWS[:3],
        (900, "é\u00a0😀 " * 45),
    ]


def test_every_plan_matches_sql(spark, tmp_path, plan):
    data_dir = write_table(tmp_path, "documents", documents_with_duplicates())
    assert to_multiset(jobs.repeated_passages(spark, data_dir).collect()) == run_sql(
        sql.REPEATED_PASSAGES_SQL, data_dir, "documents"
    )


def test_sample_documents_match_sql(spark, small_dir):
    actual = jobs.repeated_passages(spark, small_dir).collect()
    assert to_multiset(actual) == run_sql(
        sql.REPEATED_PASSAGES_SQL, small_dir, "documents"
    )


def test_preserves_whitespace_and_orders_null_and_duplicate_ids(spark, plan):
    rows = [
        (None, "x y z"),
        (5, "x y z\n"),
        (5, "x y z\n"),
        (6, " a\tx y  z\nb\n\nx y z "),
        (6, None),
    ]
    actual = remove_repeated_substrings(
        with_passthrough_columns(documents(spark, rows), "spans", "n_words"),
        min_words=3,
    ).collect()
    assert to_multiset(
        (row.doc_id, row.text, row.n_words, row.n_removed, *row.spans) for row in actual
    ) == to_multiset(
        [
            (None, "", 3, 3, (0, 3)),
            *[(5, "x y z\n", 3, 0)] * 2,
            (6, " a\tb\n\n", 8, 6, (1, 4), (5, 8)),
            (6, "", 0, 0),
        ]
    )
    assert passthrough_columns_unchanged(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
