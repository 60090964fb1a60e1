"""Tests for gradient boosting on weighted flag combinations, checked against boosting on ungrouped rows."""

from dataclasses import replace

import numpy as np
from pyspark.ml.regression import GBTRegressor

from tabloom.models.flag_boosting import MAX_UNGROUPED_ROWS
from tabloom.models.mllib import MLlibEstimator, gradient_boosting
from tabloom.plans.catalogue.price_models import TREE_MODELS


def test_large_input_is_grouped_by_flags_and_matches_ungrouped_model(
    spark, monkeypatch
):
    features_expr = "array(double(id % 100 = 7), double(id % 2), double(id % 3 = 0), double(id % 7 = 0), 0D) AS features"
    price_expr = "9 * features[0] + features[1] * features[2] - features[3] / 3 + sin(id) AS log_price"
    train_df = spark.range(MAX_UNGROUPED_ROWS + 1).selectExpr(
        "id AS row_no", features_expr, price_expr
    )
    fit_row_counts = []
    original_fit = GBTRegressor.fit
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda self, df: fit_row_counts.append(df.count()) or original_fit(self, df),
    )

    grouped_model = replace(TREE_MODELS["GradientBoosting"], rounds=4).fit(train_df)
    ungrouped_model = MLlibEstimator(
        gradient_boosting(rounds=4, depth=3), "log_price", ["row_no"]
    ).fit(train_df)

    assert fit_row_counts == [12, train_df.count()]
    actual, expected = (
        model.transform(train_df).select("prediction").toPandas()
        for model in (grouped_model, ungrouped_model)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)
    np.testing.assert_allclose(
        grouped_model.importances, ungrouped_model.importances, atol=1e-9
    )
