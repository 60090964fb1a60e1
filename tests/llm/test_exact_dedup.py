"""Tests for exact deduplication and its digest index."""

import hashlib

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tabloom.llm import exact_dedup, jobs, sql
from tabloom.llm.cuckoo import INITIAL_BUCKETS, CuckooFilter, DigestIndex
from tabloom.llm.exact_dedup import (
    digests,
    drop_exact_duplicates,
    drop_indexed_duplicates,
    mark_exact_duplicates,
)
from tabloom.operators import lookup
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    passthrough_columns_unchanged,
    documents,
    run_sql,
    with_passthrough_columns,
    write_table,
)

ROWS = [(n, "hot" if n % 3 == 0 else f"text {n // 4}") for n in range(300)]
ROWS += [
    (400, "Hot"),
    (401, "hot "),
    (402, "long " * 300_000),
    (403, "long " * 300_000),
    *EDGE_CASE_ROWS,
]


def digest_of_length():
    return expr("unhex(sha2(string(length(ifnull(text, ''))), 256))")


def test_duplicate_report_matches_reference_sql(spark, tmp_path, small_dir):
    for data_dir in (write_table(tmp_path, "documents", ROWS), small_dir):
        assert to_multiset(jobs.exact_copies(spark, data_dir).collect()) == run_sql(
            sql.EXACT_DUPLICATES_SQL, data_dir, "documents"
        )


def test_keeps_one_row_per_text_despite_digest_collisions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(exact_dedup, "text_digest", digest_of_length)
    deduplicated = drop_exact_duplicates(
        with_passthrough_columns(documents(spark, ROWS))
    ).collect()
    max_id_by_text = {
        text or "": doc_id
        for doc_id, text in sorted(
            ROWS, key=lambda row: (row[0] is not None, row[0] or 0)
        )
    }
    assert to_multiset(
        (row.text or "", row.doc_id) for row in deduplicated
    ) == to_multiset(max_id_by_text.items()) and passthrough_columns_unchanged(
        deduplicated
    )


def test_marks_duplicates_by_text_despite_digest_collisions(spark, monkeypatch):
    docs_df = with_passthrough_columns(documents(spark, ROWS), "content", "keep_id")
    dedup_columns = ["keep_id", "group_size", "kept"]
    baseline = mark_exact_duplicates(docs_df).collect()
    monkeypatch.setattr(exact_dedup, "text_digest", digest_of_length)
    with_collisions = mark_exact_duplicates(docs_df).collect()
    assert to_multiset(with_collisions, "doc_id", *dedup_columns) == to_multiset(
        baseline, "doc_id", *dedup_columns
    )
    assert to_multiset(baseline, "text", *dedup_columns)["hot", 297, 100, False] == 99
    assert passthrough_columns_unchanged([*baseline, *with_collisions])


@pytest.fixture
def small_tasks(spark, many_partitions):
    """Lower the AQE size thresholds so that a partition of a few kilobytes can count as skewed."""
    conf_keys = [
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ]
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 48)
    for conf_key in conf_keys:
        spark.conf.set(f"spark.sql.adaptive.{conf_key}", "16k")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    for conf_key in conf_keys:
        spark.conf.unset(f"spark.sql.adaptive.{conf_key}")


def test_hot_key_duplicates_are_split_across_tasks(spark, monkeypatch, small_tasks):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    docs_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'hot', string(id DIV 3)) AS text",
        "sha2(string(id), 512) AS url",
    )
    marked_rows = (
        mark_exact_duplicates(docs_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    hot_key_rows = [row for row in marked_rows if row.text == "hot"]
    assert to_multiset(hot_key_rows, "keep_id", "group_size") == {
        (29_997, 10_000): 10_000
    }
    assert max(to_multiset(hot_key_rows, "task").values()) <= len(hot_key_rows) / 4


def test_digest_index_supports_resize_delete_and_parquet_round_trip(spark, tmp_path):
    docs_df = spark.range(6000).selectExpr("id AS doc_id", "string(id % 5000) AS text")
    DigestIndex.empty(spark, expected_keys=10).insert(
        digests(docs_df)
    ).shards.write.parquet(f"{tmp_path}/index")
    index = DigestIndex(spark.read.parquet(f"{tmp_path}/index"), 1)
    index = index.delete(
        digests(
            docs_df.where("doc_id < 2000").union(
                documents(spark, [(1, "never inserted")])
            )
        )
    )
    remaining_texts = [*range(1000), *range(2000, 5000)]
    assert to_multiset(index.live().collect()) == to_multiset(
        (hashlib.sha256(b"%d" % text).digest(), 1) for text in remaining_texts
    )
    assert CuckooFilter(index.shards.first().filter).buckets > INITIAL_BUCKETS
    assert sorted(
        row.doc_id for row in drop_indexed_duplicates(docs_df, index).collect()
    ) == list(range(1000, 2000))


def test_empty_input_returns_empty_results(spark):
    assert (
        mark_exact_duplicates(
            with_passthrough_columns(documents(spark, []), "kept", "keep_id")
        ).collect()
        == []
    )
