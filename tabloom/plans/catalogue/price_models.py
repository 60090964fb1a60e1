"""Regression models that predict a product's log price from its binary features."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, avg, col, explode, size

from tabloom.features.base import PREDICTION
from tabloom.features.encoding import MultiHotEncoder, MultiHotEncoderModel
from tabloom.features.fourier import WithGaussianKernel
from tabloom.models.flag_boosting import BinaryFeatureBoosting
from tabloom.models.flag_forest import FlagForest
from tabloom.models.inspection import importance_table
from tabloom.models.linear import SparseRegression
from tabloom.models.nearest import NearestNeighbours
from tabloom.models.support_vectors import SupportVectors
from tabloom.models.validation import fit_and_score
from tabloom.operators.metrics import (
    select_best_model,
    model_priority,
    regression_report,
)
from tabloom.operators.splits import holdout_split
from tabloom.plans import job
from tabloom.plans.catalogue.feature_table import (
    catalogue_feature_table,
    build_product_features,
    read_stored_features,
)
from tabloom.plans.catalogue.products import read_classified_products
from tabloom.session import (
    run_concurrently,
    get_default_output_dir,
    materialize,
    create_local_dataframe,
    spread,
)
from tabloom.sources.outputs import RunDate, RunFolder

KEY = ["row_no"]
LABEL = "log_price"
HOLDOUT_FRACTION = 0.2

TREE_MODELS = {
    "RandomForest": FlagForest(LABEL, KEY, trees=100, depth=30, min_leaf_rows=3),
    "GradientBoosting": BinaryFeatureBoosting(LABEL, KEY, rounds=100, depth=3),
}
RIDGE = SparseRegression(LABEL, penalty=1.0)
LASSO = SparseRegression(LABEL, penalty=0.1, lasso=True)
KNN = NearestNeighbours(LABEL, KEY, neighbours=5, search="flags")

LOG_PRICE_EXPRS = [f"{LABEL} AS true_log_price", f"{PREDICTION} AS predicted_log_price"]


def _build_kernel_regressor(train_df: DataFrame, num_features: int) -> Estimator:
    """Build a Gaussian-kernel SVR with the standard gamma: 1 / (num_features * variance of the feature matrix)."""
    density = (train_df.agg(avg(size("slots"))).first()[0] or 0) / max(num_features, 1)
    gamma = 1 / (num_features * density * (1 - density) or 1)
    return WithGaussianKernel(
        SupportVectors(LABEL, KEY, cost=1.0, epsilon=0.1, tolerance=0.003), gamma
    )


def _encode_training_data(
    features_df: DataFrame,
) -> tuple[DataFrame, MultiHotEncoderModel]:
    """Return the rows that have a price, with flags encoded as a sparse vector, and the fitted encoder."""
    priced_df = features_df.dropna(subset=LABEL).select(*KEY, LABEL, "flags")
    encoder = MultiHotEncoder("flags").fit(priced_df)
    return materialize(encoder.transform(spread(priced_df)).drop("flags")), encoder


def _read_training_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, MultiHotEncoderModel]:
    return _encode_training_data(
        materialize(build_product_features(read_classified_products(spark, data_dir)))
    )


def _fit_coefficients(
    estimator: SparseRegression, encoded_df: DataFrame, encoder: MultiHotEncoderModel
) -> DataFrame:
    """Fit the estimator and return its coefficients. The intercept is listed as a constant feature in slot -1."""
    spark = encoded_df.sparkSession
    coefficients = enumerate(estimator.fit(encoded_df).coefficients[0], -1)
    feature_names_df = encoder.book.table.unionByName(
        create_local_dataframe(spark, [(-1, "(intercept)")], "slot int, feature string")
    )
    slot_counts_df = (
        encoded_df.select(explode(array_append("slots", -1)).alias("slot"))
        .groupBy("slot")
        .count()
    )
    weights_df = slot_counts_df.join(feature_names_df, "slot").join(
        create_local_dataframe(spark, coefficients, "slot int, weight double"), "slot"
    )
    return weights_df.selectExpr("feature", "count AS products", "weight")


@job
def catalogue_ridge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each category, gender and material on log price using ridge regression."""
    return _fit_coefficients(RIDGE, *_read_training_data(spark, data_dir))


@job
def catalogue_lasso_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the features most predictive of log price using lasso regression. The others get weight 0."""
    return _fit_coefficients(LASSO, *_read_training_data(spark, data_dir))


@job
def catalogue_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 20 features by importance for each of the random forest and gradient boosting models."""
    encoded_df, encoder = _read_training_data(spark, data_dir)
    models = run_concurrently(
        spark,
        [partial(estimator.fit, encoded_df) for estimator in TREE_MODELS.values()],
    )
    return importance_table(dict(zip(TREE_MODELS, models)), encoder.book.table)


@job
def catalogue_kernel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log price using Gaussian-kernel support vector regression, with 20% of the products held out."""
    encoded_df, encoder = _read_training_data(spark, data_dir)
    split_df = holdout_split(encoded_df, KEY, HOLDOUT_FRACTION)
    train_df = split_df.where("split = 'train'")
    model = _build_kernel_regressor(train_df, encoder.width).fit(train_df)
    return model.transform(split_df).selectExpr(*KEY, "split", *LOG_PRICE_EXPRS)


@job
def catalogue_neighbour_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log price on a 20% holdout as the mean of the five nearest training neighbours, using exact search."""
    split_df = holdout_split(
        _read_training_data(spark, data_dir)[0], KEY, HOLDOUT_FRACTION
    )
    model = KNN.fit(split_df.where("split = 'train'"))
    return model.transform(split_df.where("split = 'val'")).selectExpr(
        *KEY, *LOG_PRICE_EXPRS
    )


def compare_price_models(features_df: DataFrame, run_folder: RunFolder) -> DataFrame:
    """Train six regressors on a feature table, write their reports, and return their holdout predictions."""
    encoded_df, encoder = _encode_training_data(features_df)
    split_df = holdout_split(encoded_df, KEY, HOLDOUT_FRACTION)
    train_df = split_df.where("split = 'train'")
    estimators = {
        **TREE_MODELS,
        "Ridge": RIDGE,
        "Lasso": LASSO,
        "SVR": _build_kernel_regressor(train_df, encoder.width),
        "KNN": KNN,
    }
    models, scored_df = fit_and_score(
        estimators, train_df, split_df.where("split = 'val'"), [*KEY, LABEL]
    )
    metrics_df = regression_report(scored_df, ["model_name"], LABEL, PREDICTION).select(
        "model_name", "mse", "r2"
    )
    best_model_name = select_best_model(
        run_folder.write_csv("metrics", metrics_df), ["mse", model_priority(estimators)]
    )
    residuals_df = scored_df.selectExpr(
        "model_name", *KEY, *LOG_PRICE_EXPRS, f"{LABEL} - {PREDICTION} AS residual"
    )
    predictions_df = residuals_df.withColumn(
        "is_best", col("model_name").eqNullSafe(best_model_name)
    )
    run_folder.write_csv(
        "best_model_residuals", predictions_df.where("is_best").drop("is_best")
    )
    run_folder.write_csv(
        "feature_importance", importance_table(models, encoder.book.table)
    )
    return predictions_df


@job
def catalogue_price_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
    stored: bool = False,
) -> DataFrame:
    """Compare six price regressors on a holdout split of the feature table for ``run_date``.

    The table is built first, unless ``stored`` indicates that an earlier job has already written it.
    """
    output_dir = output_dir or get_default_output_dir(spark)
    run_date = run_date or datetime.date.today()
    if not stored:
        catalogue_feature_table(spark, data_dir, output_dir, run_date)
    run_folder = RunFolder.dated(spark, output_dir, "catalogue_models", run_date)
    return compare_price_models(
        read_stored_features(spark, output_dir, run_date), run_folder
    )
