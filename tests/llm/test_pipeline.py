"""End-to-end tests for the corpus pipeline. The abusive sentences are synthetic test data."""

import corpus_pipeline
from tabloom.session import materialize, create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    passthrough_columns_unchanged,
    random_text,
    with_passthrough_columns,
    write_table,
)

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def write_auxiliary_tables(data_dir, labels, benchmark_items):
    write_table(data_dir, "labels", labels, "doc_id long, toxic int")
    return write_table(
        data_dir, "benchmark", benchmark_items, "item_id long, text string"
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    texts = {
        doc_id: random_text(doc_id, 100) + " you idiot" * 2 * (doc_id < 20)
        for doc_id in range(100)
    }
    texts |= {
        100: texts[30],
        101: texts[31] + " more",
        102: f"{random_text(102, 100_000)} {random_text(999, 30)}",
    }
    rows = [
        (doc_id, text, ("a", "b", None)[doc_id % 3]) for doc_id, text in texts.items()
    ] + [(*row, "a") for row in EDGE_CASE_ROWS]
    data_dir = write_auxiliary_tables(
        tmp_path,
        [(doc_id, int(doc_id < 20)) for doc_id in range(3, 100)],
        [(1, random_text(999, 30))],
    )
    docs = with_passthrough_columns(
        create_local_dataframe(spark, rows, SOURCED_DOCUMENTS_SCHEMA),
        "score",
        "size",
        "copies",
        "leader",
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_dropped_ids in zip(
        filter_stages, [set(range(20)), {30, 9001}, {101}, {102}], strict=True
    ):
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert {row.doc_id for row in docs.collect()} - {
            row.doc_id for row in filtered_df.collect()
        } == expected_dropped_ids
        docs = filtered_df
    mixed = mix_stage(spark, docs, data_dir).collect()
    word_counts = {
        source: sum(row.size for row in mixed if row.source == source)
        for source in ("a", "b", None)
    }
    assert (
        abs(word_counts["b"] - 2 * word_counts["a"]) <= 150
        and abs(word_counts[None] - 3 * word_counts["a"]) <= 200
    )
    assert passthrough_columns_unchanged(mixed)


def test_empty_inputs_return_empty_mix(spark, tmp_path):
    write_table(tmp_path, "documents", [], SOURCED_DOCUMENTS_SCHEMA)
    assert (
        corpus_pipeline.run(spark, write_auxiliary_tables(tmp_path, [], [])).collect()
        == []
    )
