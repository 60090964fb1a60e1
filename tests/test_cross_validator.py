"""Tests for Spark cross-validation with the library's estimators and scorers, checked against per-fold fits."""

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql.functions import array, col, stddev
from tabloom.models.cross_validator import cross_validate
from tabloom.models.scorers import Scorer
from tabloom.operators.metrics import original_scale_score, r_squared
from tabloom.operators.moments import solve_lasso
from tabloom.plans.vehicles.validation import vehicle_scorer_cross_validation
from tests import support
from tests.support import (
    read_pandas_table,
    log1p,
    rmse,
    run_jobs_concurrently,
    add_intercept_column,
)

ORIGINAL_SCALE_SCORER = Scorer(original_scale_score, greater_is_better=True)


def lasso(x, y, penalty):
    """Return the weights from ``solve_lasso`` after asserting that they satisfy the KKT optimality conditions."""
    augmented = np.column_stack([add_intercept_column(x), y])
    weights = solve_lasso(augmented.T @ augmented, penalty)
    neg_gradient = (
        add_intercept_column(x).T @ (y - add_intercept_column(x) @ weights) / len(y)
    )
    assert abs(neg_gradient[0]) < 1e-9 and (np.abs(neg_gradient) < penalty + 1e-7).all()
    np.testing.assert_allclose(
        (neg_gradient * np.sign(weights))[1:][weights[1:] != 0], penalty, atol=1e-7
    )
    return weights


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(200, numPartitions=2).selectExpr(
        "int(id % 5) fold", "sin(id) x", "x + cos(3 * id) / 4 label"
    )
    return df.withColumn("features", array_to_vector(array("x")))


@pytest.fixture(scope="module")
def stock(spark):
    """Return a built-in MLlib estimator and its parameter grid."""
    estimator = LinearRegression()
    return (
        estimator,
        ParamGridBuilder().addGrid(estimator.regParam, [3.0, 0.01]).build(),
    )


@pytest.fixture(scope="module")
def results(spark, rows, stock, small_dir):
    estimator, grid = stock

    def score_fold(fold):
        models = estimator.fit(rows.where(col("fold") != fold), grid)
        predictions = (
            model.transform(rows.where(col("fold") == fold)).toPandas()
            for model in models
        )
        return [
            -rmse(np.expm1(pdf.label), np.expm1(pdf.prediction)) for pdf in predictions
        ]

    scorers = {
        "wildest": Scorer(lambda _, prediction: stddev(prediction), False),
        "rmse": RegressionEvaluator(),
    }
    custom_kwargs = {
        "regressor": DecisionTreeRegressor(),
        "grid": {"maxDepth": [3, 1]},
        "scorers": scorers,
        "fold": "id % 2 * 7",
    }
    return run_jobs_concurrently(
        {
            "lasso": lambda: vehicle_scorer_cross_validation(
                spark, small_dir
            ).toPandas(),
            "own": lambda: vehicle_scorer_cross_validation(
                spark, small_dir, **custom_kwargs
            ).toPandas(),
            "stock": lambda: cross_validate(
                *stock, rows, {"price": ORIGINAL_SCALE_SCORER}
            ),
            "separately": lambda: np.array([score_fold(fold) for fold in range(5)]),
        }
    )


def test_builtin_estimator_metrics_match_per_fold_fits(results):
    (report, model), expected = (
        results["stock"].result(),
        results["separately"].result(),
    )
    np.testing.assert_allclose(
        [model.avgMetrics, model.stdMetrics],
        [expected.mean(axis=0), expected.std(axis=0)],
    )
    np.testing.assert_allclose(
        report.toPandas().pivot(index="fold", columns="setting").score, expected
    )
    assert model.bestModel.getRegParam() == 0.01


def test_lasso_grid_search_matches_per_fold_fits(results, small_dir):
    listings = read_pandas_table(small_dir, "vehicles_train").query("price > -1")
    actual = results["lasso"].result()
    flags = {
        "damaged": listings.accident == "Damage on record",
        "title": listings.clean_title == "Yes",
    }
    x = (
        listings[["model_year"]]
        .assign(milage=log1p(listings.milage), **flags)
        .astype(float)
    )
    y = np.log1p(listings.price)
    assert len(actual) == 80
    for (penalty, fold), fold_scores in actual.groupby(["penalty", "fold"]):
        is_held_out = listings.id % 5 == fold
        x_imputed = x.fillna(x[~is_held_out].mean())
        y_true = y[is_held_out]
        y_pred = add_intercept_column(x_imputed[is_held_out]) @ lasso(
            x_imputed[~is_held_out], y[~is_held_out], penalty
        )
        expected = {
            "exp1m_rmse": -rmse(np.expm1(y_true), np.expm1(y_pred)),
            "r2": support.r_squared(y_true, y_pred),
            "mae": np.abs(y_true - y_pred).mean(),
            "mse": rmse(y_true, y_pred) ** 2,
        }
        assert dict(fold_scores[["scorer", "score"]].values) == pytest.approx(
            expected, rel=1e-7
        )
    scores = actual.groupby(["scorer", "penalty"]).score
    np.testing.assert_allclose(actual.mean_score, scores.transform("mean"))
    np.testing.assert_allclose(actual.std_score, scores.transform("std", ddof=0))
    signed_score = actual.mean_score.where(
        actual.scorer.isin(["exp1m_rmse", "r2"]), -actual.mean_score
    )
    assert (
        actual.is_best
        == (signed_score == signed_score.groupby(actual.scorer).transform("max"))
    ).all()


def test_job_accepts_custom_regressor_grid_scorers_and_folds(results):
    actual = results["own"].result()
    assert dict(actual[actual.is_best][["scorer", "maxDepth"]].values) == {
        "wildest": 1,
        "rmse": 3,
    }
    assert set(actual.fold) == {0, 7}


def test_single_fold_gives_null_scores_and_constant_label_gives_nan_r_squared(
    rows, stock
):
    report, model = cross_validate(
        *stock, rows.where("fold = 3"), {"price": ORIGINAL_SCALE_SCORER}
    )
    assert model is None and report.collect() == [
        ("price", grid_index, 3, None, None, None, False) for grid_index in (0, 1)
    ]
    assert np.isnan(
        Scorer(r_squared, True, "fold", "x").evaluate(rows.where("fold = 3"))
    )


def test_lasso_converges_with_constant_and_duplicate_columns():
    x = np.random.default_rng(0).normal(size=(50, 2))
    assert lasso(np.column_stack([x, x[:, 0], [0.1] * 50]), x @ [2, 0.01], 0.1)[
        [2, 4]
    ].tolist() == [0, 0]
