"""Tests for containment search, checked against a brute-force comparison of every document and benchmark item."""

import re
from functools import cache

import pyarrow as pa
import pytest
from pyspark import Broadcast, SparkContext

from tabloom.llm import decontamination, jobs
from tabloom.llm.decontamination import (
    ContainmentIndex,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from tabloom.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    passthrough_columns_unchanged,
    documents,
    random_text,
    with_passthrough_columns,
    write_table,
)

BENCHMARK_SCHEMA = "item_id long, text string"

BENCHMARK_ITEMS = [
    (item_id, random_text(item_id, num_words))
    for item_id, num_words in enumerate([5, 6, 9, 14, 20, 21, 36, 37, 54, 130, 700])
]
BENCHMARK_ITEMS += [
    BENCHMARK_ITEMS[3],
    (20, None),
    (21, ""),
    (22, "One id!"),
    (23, "la " * 30),
    (24, "who wrote this line"),
    (25, "zebra"),
]


def contaminated_documents():
    excerpts = [text for _, text in BENCHMARK_ITEMS[:11]]
    excerpts += [
        " ".join(excerpts[8].split()[:num_words]) for num_words in (44, 43)
    ] + [excerpts[4].upper().replace(" ", ",\n")]
    texts = [
        f"{random_text(50 + n, n * 7)} {excerpt} {random_text(90 + n, n)}"
        for excerpt in excerpts
        for n in range(12)
    ]
    texts += [
        f"{random_text(70, 200_000)} {excerpts[3]}",
        f"{excerpts[1]} {excerpts[2]}",
        random_text(71, 900),
        "la la la la la",
    ]
    texts += [
        f"{random_text(72, 5000)} Who wrote this line? {random_text(73, 9)}",
        "who wrote this",
        f"{random_text(74, 99)} zebra",
    ]
    return [
        *enumerate(texts),
        (0, "clean text under the id of a leak"),
        (None, excerpts[5]),
        *EDGE_CASE_ROWS,
    ]


@cache
def shingle_set(text, width):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def containment(item, text):
    width = min(5, len(item.split()))
    return len(shingle_set(item, width) & shingle_set(text, width)) / len(
        shingle_set(item, width)
    )


def expected_leaked_items(text):
    return sorted(
        {
            item_id
            for item_id, item in BENCHMARK_ITEMS
            if item and containment(item, text) >= 0.8
        }
    )


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 1800])
def test_leaked_items_match_brute_force(spark, tmp_path, monkeypatch, shard_bytes):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    write_table(tmp_path, "benchmark", BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    actual = jobs.benchmark_leaks(
        spark, write_table(tmp_path, "documents", contaminated_documents())
    ).collect()
    assert to_multiset(actual, "doc_id", "items") == to_multiset(
        (doc_id, ",".join(map(str, expected_leaked_items(text))))
        for doc_id, text in contaminated_documents()
    )
    assert all(
        row.contaminated == bool(row["items"]) == (row.containment >= 0.8)
        for row in actual
    )


def test_each_shard_is_destroyed_before_next_broadcast(spark, monkeypatch):
    events = []
    original_broadcast = SparkContext.broadcast
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 500)
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: events.append("sent") or original_broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda *args: events.append("released") or original_destroy(*args),
    )
    leaks_df = find_leaks(
        documents(spark, BENCHMARK_ITEMS[:10]),
        create_local_dataframe(spark, BENCHMARK_ITEMS[:10], BENCHMARK_SCHEMA),
    )
    assert len(events) > 2 and events == ["sent", "released"] * (len(events) // 2)
    assert to_multiset(leaks_df.collect(), "doc_id", "item_id") == to_multiset(
        (i, i) for i in range(10)
    )


def test_drop_contaminated_preserves_clean_documents(spark):
    docs_df = with_passthrough_columns(
        documents(spark, contaminated_documents()), "containment", "item_id"
    )
    clean_rows = drop_contaminated(
        docs_df, create_local_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).collect()
    assert to_multiset(clean_rows, "doc_id", "text") == to_multiset(
        row for row in contaminated_documents() if not expected_leaked_items(row[1])
    )
    assert passthrough_columns_unchanged(clean_rows)


def test_shared_question_prefix_yields_few_candidates_and_no_false_negatives():
    prefix = "which of the following is the best answer to"
    items = [f"{prefix} {random_text(i, 6 + i % 25)}" for i in range(2000)]
    index = ContainmentIndex(
        pa.table({"item_id": range(2000), "text": items}), 5, 0.8, 0.9999
    )
    clean_texts = [
        f"{random_text(3000 + i, 150)} {prefix} {random_text(4000 + i, 150)}"
        for i in range(400)
    ]
    assert len(index.verified(pa.array(clean_texts))[0]) < 0.001 * len(items) * len(
        clean_texts
    )
    row_indices, item_ids, _ = index.search(
        pa.array(f"{clean_texts[i % 400]} {item}" for i, item in enumerate(items))
    )
    assert row_indices.tolist() == item_ids.to_pylist() == list(range(2000))


def test_empty_inputs_have_no_leaks(spark):
    assert (
        mark_contaminated(
            documents(spark, []),
            create_local_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS),
        create_local_dataframe(spark, [], BENCHMARK_SCHEMA),
    ).count() == len(EDGE_CASE_ROWS)
