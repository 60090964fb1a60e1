"""Tests for early-stopping boosting over MLlib trees, compared with single-machine boosted decision stumps."""

import numpy as np
import pytest

from tabloom.models.patient_boosting import EarlyStoppingBoosting, BoostedTreesModel
from tabloom.session import create_local_dataframe

SCHEMA = "id long, fit int, features array<double>, y double"

RNG = np.random.default_rng(5)
POINTS = RNG.integers(0, 8, (400, 3)).astype(float)
NOISE = RNG.normal(size=len(POINTS))
LABELS = 3 * (POINTS[:, 0] > 3) + POINTS[:, 1] + NOISE


def make_training_data(spark, labels):
    """Build the training DataFrame, replacing each feature's minimum (zero) with null, which must also sort first."""
    features = [[value or None for value in point] for point in POINTS.tolist()]
    return create_local_dataframe(
        spark,
        [(index, 0, vector, labels[index]) for index, vector in enumerate(features)],
        SCHEMA,
    )


def fit_best_stump(residuals):
    split_masks = (column > threshold for column in POINTS.T for threshold in range(7))
    stump_predictions = (
        np.where(mask, residuals[mask].mean(), residuals[~mask].mean())
        for mask in split_masks
    )
    return min(
        stump_predictions,
        key=lambda predictions: np.square(residuals - predictions).sum(),
    )


def collect_predictions(model, df):
    return [row.prediction for row in model.transform(df).orderBy("id").collect()]


def test_predictions_match_reference_boosting(spark):
    df = make_training_data(spark, LABELS)
    expected = np.full(len(LABELS), LABELS.mean())
    for _ in range(7):
        expected += 0.5 * fit_best_stump(LABELS - expected)
    model = EarlyStoppingBoosting("y", ["id"], rounds=7, depth=1, rate=0.5).fit(df)
    assert collect_predictions(model, df) == pytest.approx(expected)


def test_early_stopping_keeps_only_trees_that_reduce_error(spark):
    estimator = EarlyStoppingBoosting(
        "y", ["id"], rounds=4, depth=6, rate=0.5, patience=2
    )
    signal_trees, noise_trees = (
        estimator.fit(make_training_data(spark, labels)).fits[0][1]
        for labels in (LABELS, NOISE)
    )
    assert len(signal_trees) >= 2 > len(noise_trees)


def test_no_tree_is_started_after_time_budget_expires(spark):
    df = make_training_data(spark, LABELS)
    model = EarlyStoppingBoosting("y", ["id"], seconds=0).fit(df)
    assert collect_predictions(model, df) == pytest.approx(
        [LABELS.mean()] * len(LABELS)
    )


def test_reloaded_model_scores_each_row_with_its_group_model(spark, tmp_path):
    records = [
        (0, 0, [1.0], 2.0),
        (1, 0, [2.0], 4.0),
        (2, 0, [2.0], None),
        (3, 1, [1.0], 9.0),
        (4, 2, [1.0], None),
    ]
    df = create_local_dataframe(spark, records, SCHEMA)
    estimator = EarlyStoppingBoosting("y", ["id"], rounds=1, rate=1.0, by="fit")
    estimator.fit(df).save(f"{tmp_path}/model")
    assert collect_predictions(BoostedTreesModel.load(f"{tmp_path}/model"), df) == [
        2,
        4,
        4,
        9,
        None,
    ]
    assert collect_predictions(estimator.fit(df.limit(0)), df) == [None] * len(records)


def test_hundreds_of_trees_are_scored_in_one_projection(spark):
    df = make_training_data(spark, LABELS)
    single_tree_model = EarlyStoppingBoosting("y", ["id"], rounds=1).fit(df)
    mean, trees = single_tree_model.fits[0]
    expected = mean + 300 * (
        np.array(collect_predictions(single_tree_model, df)) - mean
    )
    assert collect_predictions(
        BoostedTreesModel({0: (mean, 300 * trees)}, None), df.repartition(2)
    ) == pytest.approx(expected)
