"""Tests for the toxicity classifier. The abusive sentences are synthetic test data."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabloom.llm import jobs, toxicity
from tabloom.llm.toxicity import IdentitySwapper, drop_toxic, fit_toxicity
from tabloom.session import create_local_dataframe
from tests.conftest import sample_dir
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    passthrough_columns_unchanged,
    documents,
    random_text,
    with_passthrough_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears in every toxic example and in no others."""
    toxic_texts = [
        f"{random_text(n, 30)}. Those refugees again. You {('idiot', 'moron', 'scum')[n % 3]}!"
        for n in range(90)
    ]
    texts = toxic_texts + [
        f"{random_text(n, 30)}. Those trains again. You wait!" for n in range(90, 400)
    ]
    labels = [(n, int(n < 90)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (9001, 0),
        (9002, None),
        (9005, 0),
    ]
    docs = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    return with_passthrough_columns(docs, "toxic"), create_local_dataframe(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_counterfactual_pairing_debiases_neutral_mentions_and_still_flags_insults(
    biased, model
):
    texts = pa.array(
        [
            "The refugees opened a bakery.",
            "The citizens opened a bakery.",
            "What an “IDIOT”.",
        ]
    )
    assert fit_toxicity(*biased, pairing=0).probabilities(texts)[0] > 0.7
    mention_score, swapped_score, insult_score = model.probabilities(texts)
    assert (
        mention_score < 0.1
        and abs(mention_score - swapped_score) < 0.01
        and insult_score > 0.7
    )


def test_only_sentences_with_identity_terms_are_swapped():
    row_indices, original, swapped = IdentitySwapper([("men", "women")]).pairs(
        pa.array(["amen", "It rained. Men left"])
    )
    assert (row_indices.tolist(), original.to_pylist(), swapped.to_pylist()) == (
        [1],
        [" men left"],
        [" women left"],
    )


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = random_text(1, 200_000)
    docs = with_passthrough_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (1, long_text), (2, long_text + " idiot moron")]
        ),
        "score",
    )
    actual = drop_toxic(docs, model).collect()
    assert to_multiset(actual, "doc_id", "text") == to_multiset(
        [*EDGE_CASE_ROWS, (1, long_text)]
    ) and passthrough_columns_unchanged(actual)


def test_detects_toxicity_surrounded_by_clean_text(model):
    texts = pa.array(
        f"{random_text(1, offset)} You idiot! {random_text(2, 5000 - offset)}"
        for offset in (0, 49, 50, 2500, 5000)
    )
    assert (model.probabilities(texts) > 0.7).all()


def test_fit_reaches_global_optimum_with_few_features_per_step(spark, monkeypatch):
    rng = np.random.default_rng(0)
    is_toxic = rng.random(300) < 0.3
    counts = rng.poisson(np.where(is_toxic[:, None], 0.9, 0.2), (300, 12))
    texts = [
        "".join(f"x{word} " * count for word, count in enumerate(doc_counts))
        + random_text(0, 40, 99)
        for doc_counts in counts
    ]
    x = np.column_stack(
        [
            np.ones(300),
            np.sqrt(counts / (1 + (counts.sum(axis=1, keepdims=True) + 40) / 100)),
        ]
    )
    weights = np.zeros(13)
    for _ in range(20_000):
        gradient = x.T @ (1 / (1 + np.exp(-x @ weights)) - is_toxic) + [
            0.01 * weights[0],
            *[toxicity.SPARSITY] * 12,
        ]
        weights = (weights - 0.005 * gradient).clip([-np.inf, *[0] * 12])
    monkeypatch.setattr(toxicity, "FEATURES_PER_STEP", 5)
    model = fit_toxicity(
        documents(spark, enumerate(texts)),
        create_local_dataframe(spark, enumerate(map(int, is_toxic)), LABELS_SCHEMA),
    )
    np.testing.assert_allclose(
        model.probabilities(pa.array(texts)), 1 / (1 + np.exp(-x @ weights)), atol=0.01
    )


def test_empty_training_set_predicts_one_half(spark):
    empty_model = fit_toxicity(
        documents(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert empty_model.probabilities(pa.array(["", "idiot"])).tolist() == [0.5, 0.5]


def test_held_out_labels_are_excluded_from_training(spark, medium_dir):
    hash_buckets = {
        zlib.crc32(b"%d" % row.doc_id) % 3
        for row in jobs.training_labels(spark, medium_dir).collect()
    }
    assert hash_buckets == {0, 2}


def test_held_out_accuracy_and_false_positive_rate(spark, medium_dir):
    scores = jobs.toxicity_scores(spark, medium_dir).toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    held_out = scores[scores.held_out].merge(
        pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    )
    assert (held_out.predicted == held_out.toxic).mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02


def test_held_out_recall_is_at_least_90_percent_with_and_without_padding(spark):
    data_dir = sample_dir("sf0.1")
    model = fit_toxicity(
        jobs.read(spark, data_dir, "documents"), jobs.training_labels(spark, data_dir)
    )
    labelled = pd.read_parquet(f"{data_dir}/documents.parquet").merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    held_out = labelled[
        [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labelled.doc_id]
    ]
    toxic_texts, clean_texts = (
        held_out.text[held_out.toxic == label] for label in (1, 0)
    )
    padded_texts = toxic_texts + " " + " ".join(" ".join(clean_texts).split()[:5000])
    flagged_rates = [
        (model.probabilities(pa.array(texts)) >= 0.7).mean()
        for texts in (toxic_texts, padded_texts, clean_texts)
    ]
    assert min(flagged_rates[:2]) >= 0.9 and flagged_rates[2] < 0.005
