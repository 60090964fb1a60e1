"""Tests for per-source size targets and Pareto sampling."""

import random

import pytest
from pyspark.sql.functions import col

from tabloom.llm import jobs
from tabloom.llm.mixing import mix_sources, explode_copies, compute_source_targets
from tabloom.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    passthrough_columns_unchanged,
    with_passthrough_columns,
    write_table,
)

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sources = create_local_dataframe(
        spark,
        [(10, 3), (110, 2), (880, 1), (0, 3), (20, 0)],
        "source_size long, weight int",
    )
    assert [
        row.target for row in compute_source_targets(sources).collect()
    ] == pytest.approx([30, 330, 660, 0, 0])


def test_each_source_is_within_half_a_document_of_target(
    spark, tmp_path, many_partitions
):
    rng = random.Random(1)
    sources = ["Z"] * 600 + ["a"] * 200 + ["é"] * 10 + [None] * 150
    rows = [
        (doc_id, "w " * rng.randrange(1, 90), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(*row, "a") for row in EDGE_CASE_ROWS] + [(2000, None, "über")]
    mix = jobs.source_mix(
        spark, write_table(tmp_path, "documents", rows, SOURCED_DOCUMENTS_SCHEMA)
    ).collect()
    assert to_multiset(mix, "doc_id", "size") == to_multiset(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    targets, sizes = (
        {row.source: row[name] for row in mix} for name in ("target", "source_size")
    )
    unit_target = (sum(sizes.values()) - 3 * sizes["é"]) / 5
    assert targets == pytest.approx(
        {
            "Z": unit_target,
            "a": 2 * unit_target,
            "é": 3 * sizes["é"],
            "über": 0,
            None: 2 * unit_target,
        }
    )
    for source, target in targets.items():
        source_rows = [row for row in mix if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 45
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )
    assert to_multiset(
        jobs.source_mix(
            spark,
            write_table(tmp_path, "documents", rows[::-1], SOURCED_DOCUMENTS_SCHEMA),
        ).collect()
    ) == to_multiset(mix)


def test_inclusion_is_proportional_to_priority_at_fixed_sample_size(spark):
    docs = spark.range(6000).selectExpr(
        "id doc_id", "'w' text", "'s' source", "array(1, 3, NULL)[id % 3] q"
    )
    weights = create_local_dataframe(spark, [("s", 1.0)], WEIGHTS_SCHEMA)
    sampled = explode_copies(
        mix_sources(
            with_passthrough_columns(docs, "size"),
            weights,
            priority=col("q"),
            share=0.2,
        )
    ).collect()
    assert len(sampled) == 1200 and passthrough_columns_unchanged(sampled)
    assert to_multiset(sampled, "q") == pytest.approx({(1,): 300, (3,): 900}, abs=45)


def test_sample_is_prefix_of_reference_pareto_ranking(spark):
    columns = (
        "id doc_id",
        "repeat('w ', IF(id = 7, 100000, 1 + id * 37 % 900)) text",
        "'s' source",
        "1 + id % 4 q",
    )
    weights = create_local_dataframe(spark, [("s", 1.0)], WEIGHTS_SCHEMA)
    mixed_df = mix_sources(
        spark.range(800).selectExpr(*columns), weights, priority=col("q"), share=1.4
    )
    actual = mixed_df.selectExpr(
        "size", "q", "copies", "xxhash64(0, doc_id, size) AS draw"
    ).toPandas()
    remainder = 0.4 * actual["size"].sum()
    uniform = actual.draw.to_numpy().view("uint64") / 2.0**64
    inclusion_prob = actual.q * remainder / (actual["size"] * actual.q).sum()
    ranked = actual.assign(
        odds=uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))
    ).sort_values("odds")
    num_sampled = (ranked["size"].cumsum() - remainder).abs().argmin() + 1
    assert (
        ranked.copies.tolist() == [2] * num_sampled + [1] * (800 - num_sampled)
        and actual["size"].max() == 100_000
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        jobs.mix_with_cyclic_weights(
            create_local_dataframe(spark, [], SOURCED_DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )
