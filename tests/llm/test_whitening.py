"""Tests for incremental eigendecomposition and whitening, checked against a direct covariance decomposition."""

from functools import reduce

import numpy as np
import pytest

from tabloom.llm import whitening
from tabloom.llm.jobs import whitened_embeddings
from tabloom.llm.spectrum import Spectrum, rank_one_update
from tabloom.llm.whitening import fit_whitening, identity_error, whiten
from tabloom.session import create_local_dataframe
from tests.llm.support import (
    passthrough_columns_unchanged,
    with_passthrough_columns,
    write_table,
)
from tests.support import records

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, float("nan"), 2.0],
    [float("-inf"), 0.0, 0.0],
]

SPECTRA = {
    "spread": lambda rng: rng.random(24),
    "zero": lambda rng: np.zeros(24),
    "tied": lambda rng: rng.integers(0, 3, 24).astype(float),
    "nearly tied": lambda rng: 1 + rng.random(24) * 1e-13,
    "graded": lambda rng: 10.0 ** -np.arange(24),
    "huge": lambda rng: rng.random(24) * 1e200,
}


def embeddings(spark, vectors):
    return create_local_dataframe(spark, enumerate(vectors), EMBEDDINGS_SCHEMA)


def reference_whitening(points, train_points):
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(train_points.T, bias=True))
    return ((points - train_points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, ::-1
    ], eigenvalues[::-1] / eigenvalues.sum()


def assert_equal_up_to_signs(actual, expected):
    np.testing.assert_allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-8
    )


@pytest.mark.parametrize("kind", SPECTRA)
def test_rank_one_update_preserves_exact_orthonormal_decomposition(kind):
    rng = np.random.default_rng(0)
    for _ in range(40):
        eigenvalues = np.sort(SPECTRA[kind](rng))
        eigenvectors = np.linalg.qr(rng.normal(size=(24, 24))).Q
        loadings = rng.normal(size=24) * 10.0 ** -rng.integers(
            0, rng.integers(1, 20), 24
        )
        update = (
            eigenvectors
            @ loadings
            * np.sqrt(eigenvalues[-1] or 1)
            * 10.0 ** rng.integers(-6, 6)
        )
        expected = (eigenvectors * eigenvalues) @ eigenvectors.T + np.outer(
            update, update
        )
        eigenvalues, eigenvectors = rank_one_update(eigenvalues, eigenvectors, update)
        np.testing.assert_allclose(
            eigenvectors.T @ eigenvectors, np.eye(24), atol=1e-13
        )
        np.testing.assert_allclose(
            (eigenvectors * eigenvalues) @ eigenvectors.T,
            expected,
            atol=1e-13 * eigenvalues[-1],
        )
        assert (np.diff(eigenvalues) >= 0).all()


def test_single_points_blocks_and_merges_give_the_same_spectrum():
    points = np.random.default_rng(1).normal(size=(300, 12)) * np.arange(1, 13) + 1e6
    expected = np.linalg.eigvalsh(np.cov(points.T, bias=True) * 300)
    empty = Spectrum.empty(12)
    blocks = np.split(points, [1, 6, 100])
    for spectrum in (
        reduce(Spectrum.with_points, points[:, None], empty),
        reduce(Spectrum.with_points, blocks, empty),
        reduce(Spectrum.merge, map(empty.with_points, blocks)),
    ):
        np.testing.assert_allclose(spectrum.values, expected, rtol=1e-9)
        np.testing.assert_allclose(spectrum.mean, points.mean(axis=0))


def test_whitening_with_multilevel_merge_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 16)) @ rng.normal(size=(16, 16)) + 50
    points[:300] = points[0]
    df = embeddings(spark, points.tolist()).repartition(7).cache()
    actual = whiten(df).orderBy("vec_id").toPandas().whitened
    assert_equal_up_to_signs(np.stack(actual), reference_whitening(points, points)[0])
    df = df.coalesce(3)
    model = fit_whitening(df, components=3)
    assert (
        identity_error(model, df) < 1e-12
        and identity_error(model, df.where("vec_id < 400")) > 0.1
    )


def test_invalid_vectors_yield_null_and_other_columns_are_preserved(spark):
    valid_vectors = [[0.0, 0.0, 5.0], [2.0, 0.0, 5.0]] * 2
    df = with_passthrough_columns(
        embeddings(spark, [*valid_vectors, *INVALID_EMBEDDINGS, [1.0] * 100_000]),
        "whitened",
        "vector",
        "part",
    )
    actual = whiten(df).orderBy("vec_id").collect()
    np.testing.assert_allclose(
        [row.whitened for row in actual[:4]], [[-1, 0, 0], [1, 0, 0]] * 2, atol=1e-12
    )
    assert [row.whitened for row in actual[4:]] == [
        None
    ] * 6 and passthrough_columns_unchanged(actual)


def test_tied_eigenvalues_still_give_unit_covariance(spark):
    df = embeddings(spark, [*np.eye(5).tolist(), *(-np.eye(5)).tolist()])
    model = fit_whitening(df)
    assert identity_error(model, df) < 1e-12 and model.explained == pytest.approx(
        [0.2] * 5
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), (INVALID_EMBEDDINGS, [None] * 5), ([[0.1, 0.7]] * 3, [[0, 0]] * 3)],
)
def test_zero_variance_inputs(spark, tmp_path, vectors, expected):
    assert [
        row.whitened for row in whiten(embeddings(spark, vectors)).collect()
    ] == expected
    report = whitened_embeddings(
        spark,
        write_table(tmp_path, "embeddings", enumerate(vectors), EMBEDDINGS_SCHEMA),
    ).collect()
    assert [row[2:] for row in report] == [
        (1, 0, 0, 0, 0) for scores in expected for _ in scores or ()
    ]


def test_report_fits_on_deduplicated_vectors_and_transforms_all_valid_rows(
    spark, small_dir, tmp_path
):
    vectors = [row["embedding"] for row in records(small_dir, "embeddings")]
    vectors += [vectors[0]] * 100
    data_dir = write_table(
        tmp_path,
        "embeddings",
        enumerate([*vectors, *INVALID_EMBEDDINGS]),
        EMBEDDINGS_SCHEMA,
    )
    actual = (
        whitened_embeddings(spark, data_dir)
        .toPandas()
        .pivot(index="vec_id", columns="component")
    )
    points = np.floor(256 * np.array(vectors)).astype(int)
    distinct_points = np.unique(points, axis=0)
    scores, variance_ratios = reference_whitening(points, distinct_points)
    assert_equal_up_to_signs(actual.whitened[[1, 2, 3, 4]].to_numpy(), scores[:, :4])
    np.testing.assert_allclose(
        actual.explained.drop_duplicates(), [variance_ratios[:4]], rtol=1e-10
    )
    assert (
        actual.deviation[4].tolist()
        == ((len(distinct_points) * points - distinct_points.sum(axis=0)) ** 2)
        .sum(axis=1)
        .tolist()
    )
    assert (actual.n == len(distinct_points)).all().all() and (
        actual.identity_error < 1e-12
    ).all().all()
