"""Evaluate, store, blend and restack the out-of-fold predictions of price models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, dense_rank, element_at, expr, lit

from tabloom.features.base import FEATURES, PREDICTION
from tabloom.functions.numeric import feature_array
from tabloom.models.blending import Blend
from tabloom.models.patient_boosting import EarlyStoppingBoosting
from tabloom.models.validation import FIT, Folds, predict_out_of_fold
from tabloom.operators.lookup import attach
from tabloom.operators.metrics import (
    fold_scores,
    model_priority,
    mse,
    regression_report,
    rmse_scores,
)
from tabloom.operators.ordering import top_k_per_key, place
from tabloom.operators.reshape import union_tagged
from tabloom.operators.splits import stratified_folds
from tabloom.plans import job
from tabloom.session import get_default_output_dir, materialize
from tabloom.sources.outputs import RunDate, RunFolder
from tabloom.sources.prediction_stores import BasePredictionStore
from tabloom.sources.schemas import BASE_MODELS
from tabloom.sources.tables import read_table

MODEL_KEY = ["run_version", "model_name"]

META_FOLDS = Folds(2)
META_LEARNER = EarlyStoppingBoosting(
    "correction", ["id"], rounds=300, rate=0.05, min_leaf_rows=300, patience=25, by=FIT
)


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicles_train").select("id", "price")


def _read_predictions_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join out-of-fold predictions to actual prices, dropping listings that are no longer in the training table."""
    return read_table(spark, data_dir, "base_oof").join(
        _read_prices(spark, data_dir), "id"
    )


def _unpivot_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.unpivot(
        ["run_version", "id", "fold", "price"],
        list(BASE_MODELS),
        "model_name",
        PREDICTION,
    )


@job
def regression_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
) -> DataFrame:
    """Write the error metrics, R squared and predicted-vs-actual regression line of every stored price model."""
    report = regression_report(
        _unpivot_predictions(_read_predictions_with_prices(spark, data_dir)),
        MODEL_KEY,
        "price",
        PREDICTION,
    )
    run = RunFolder.dated(spark, output_dir, "price_model_metrics", run_date)
    return run.write_csv("metrics", report.withColumnRenamed("n", "listings"))


@job
def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each version's price models by mean RMSE across folds, with its standard deviation and the pooled RMSE."""
    scores = fold_scores(
        _unpivot_predictions(_read_predictions_with_prices(spark, data_dir)),
        MODEL_KEY,
        "price",
        PREDICTION,
        rmse_scores,
    )
    summary = scores.toDF(
        *MODEL_KEY,
        "fold",
        "listings",
        "fold_rmse",
        "mean_rmse",
        "std_rmse",
        "pooled_rmse",
    )
    rank_window = Window.partitionBy("run_version").orderBy(
        F.round("mean_rmse", 6), "model_name"
    )
    return summary.withColumn("place", dense_rank().over(rank_window))


@job
def best_model_residuals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
) -> DataFrame:
    """Write each listing's actual price, predicted price and residual for the best model of each version."""
    predictions = _read_predictions_with_prices(spark, data_dir)
    mse_by_model = (
        _unpivot_predictions(predictions)
        .groupBy(*MODEL_KEY)
        .agg(mse("price", PREDICTION).alias("mse"))
        .dropna()
    )
    best_models = top_k_per_key(
        mse_by_model, ["run_version"], ["mse", model_priority(BASE_MODELS)]
    ).drop("mse")
    predicted_price = element_at(
        feature_array(BASE_MODELS), model_priority(BASE_MODELS).cast("int")
    )
    residuals = attach(predictions, best_models, ["run_version"]).select(
        "run_version",
        "id",
        "model_name",
        col("price").alias("true_price"),
        predicted_price.alias("predicted_price"),
        (col("price") - predicted_price).alias("residual"),
    )
    return RunFolder.dated(
        spark, output_dir, "price_model_residuals", run_date
    ).write_csv("residuals", residuals)


@job
def base_prediction_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all base predictions by version and model, then read back the latest version joined to actual prices."""
    store = BasePredictionStore(
        spark, f"{output_dir or get_default_output_dir(spark)}/base_predictions"
    )
    splits = {
        split: read_table(spark, data_dir, f"base_{split}") for split in ("oof", "test")
    }
    prices = _read_prices(spark, data_dir).withColumn("split", lit("oof"))
    store.write(union_tagged(splits, "split"), BASE_MODELS)
    return store.read(BASE_MODELS).join(prices, ["split", "id"], "left")


@job
def vehicle_blend_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
) -> DataFrame:
    """Blend the stored models with cross-validated non-negative weights, and write the blended test predictions."""
    test_df = (
        read_table(spark, data_dir, "base_test")
        .dropna()
        .withColumn("fold", lit(None).cast("int"))
    )
    blend = Blend("price", BASE_MODELS).fit(
        _read_predictions_with_prices(spark, data_dir)
    )
    blended = (
        blend.transform(test_df)
        .selectExpr("id", "run_version", f"{PREDICTION} AS price")
        .dropna()
    )
    RunFolder.dated(spark, output_dir, "price_blend", run_date).write_csv(
        "test_predictions", blended
    )
    return blend.weights(spark)


def _with_ensemble_features(df: DataFrame) -> DataFrame:
    """Add the mean of each row's base predictions, and ``features``: that mean and each model's deviation from it.

    Tree predictions are piecewise constant, so the trees fit the residual of the ensemble mean instead of the price.
    """
    non_null_expr = f"array_compact(array({', '.join(BASE_MODELS)}))"
    mean_expr = f"try_divide(aggregate({non_null_expr}, 0D, (a, b) -> a + b), size({non_null_expr}))"
    features_expr = f"array(mean, {', '.join(f'{model} - mean' for model in BASE_MODELS)}) AS {FEATURES}"
    return df.selectExpr("*", f"{mean_expr} AS mean").selectExpr("*", features_expr)


@job
def vehicle_restack_stored(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: int | None = None,
    seconds: float = 180,
) -> DataFrame:
    """Train a boosted-tree meta-model on one version's stored predictions (the latest by default).

    Writes its test predictions and a leaderboard that ranks it against the base models.
    """
    base_predictions = {
        split: read_table(spark, data_dir, f"base_{split}") for split in ("oof", "test")
    }
    if version is None:
        version = base_predictions["oof"].agg(F.max("run_version")).first()[0]
    splits = {
        split: df.where(col("run_version") == version).drop("fold")
        for split, df in base_predictions.items()
    }
    if missing_from := [
        f"base_{split}" for split, df in splits.items() if df.isEmpty()
    ]:
        raise ValueError(
            f"version {version} is missing from {' and '.join(missing_from)}"
        )

    oof = stratified_folds(
        splits["oof"].join(_read_prices(spark, data_dir), "id"),
        ["id"],
        [],
        META_FOLDS.count,
    )
    features_df = materialize(
        _with_ensemble_features(
            union_tagged({"oof": oof, "test": splits["test"]}, "split")
        )
    )
    global_mean = features_df.where("split = 'oof'").agg(avg("mean")).first()[0] or 0.0
    features_df = features_df.fillna(global_mean, "mean").withColumn(
        "correction", col("price") - col("mean")
    )
    learner = replace(META_LEARNER, seconds=seconds)
    passthrough_cols = ["split", "id", "run_version", "price", "mean", *BASE_MODELS]
    corrections = predict_out_of_fold(
        learner,
        META_FOLDS,
        features_df.where("split = 'oof'"),
        features_df,
        passthrough_cols,
    )
    scored = materialize(
        corrections.withColumn("meta_model", expr(f"mean + coalesce({PREDICTION}, 0)"))
    )

    unpivoted = scored.unpivot(
        ["price"], [*BASE_MODELS, "meta_model"], "model_name", PREDICTION
    )
    rmse_by_model = rmse_scores(
        unpivoted, ["model_name"], "price", PREDICTION
    ).withColumnRenamed("score", "rmse")
    reports = {
        "leaderboard": lambda: rmse_by_model.withColumn(
            "place", place(["rmse", "model_name"])
        ),
        "test_predictions": lambda: scored.where("split = 'test'").selectExpr(
            "id", "meta_model AS price"
        ),
    }
    RunFolder.versioned(spark, output_dir, "price_restack", version).write_reports(
        reports, as_csv=True
    )
    return scored.selectExpr(
        "split",
        "id",
        "run_version",
        "price AS true_price",
        "meta_model AS predicted_price",
    )
