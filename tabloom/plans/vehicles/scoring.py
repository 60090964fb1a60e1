"""A lightweight price model, saved with its preprocessing stages for batch and streaming inference."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expm1, log1p

from tabloom.features.base import PREDICTION, Bundle, DerivedColumnTransformer
from tabloom.features.imputing import MeanImputer
from tabloom.models.linear import Ridge
from tabloom.plans import job
from tabloom.sources.outputs import RunDate, RunFolder
from tabloom.sources.tables import read_table

MODEL_INPUTS = {
    "log_milage": "log1p(milage)",
    "damaged": "accident <=> 'Damage on record'",
    "has_clean_title": "clean_title <=> 'Yes'",
}
MODEL_NUMERIC_FEATURES = ["model_year", "log_milage"]
MODEL_FEATURES = [*MODEL_NUMERIC_FEATURES, "damaged", "has_clean_title"]


def fit_price_model(listings: DataFrame) -> Bundle:
    """Fit a pipeline of mean imputation and ridge regression of log price on year, milage, damage and title."""
    stages = [
        DerivedColumnTransformer(MODEL_INPUTS),
        MeanImputer(MODEL_NUMERIC_FEATURES),
        Ridge("log_price", MODEL_FEATURES),
    ]
    train_df = listings.where("price > -1").withColumn("log_price", log1p("price"))
    return Bundle(Pipeline(stages=stages).fit(train_df))


def predict_prices(listings: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_price`` to a batch or streaming DataFrame of listings, using only the saved model."""
    return (
        Bundle.load(model_path)
        .transform(listings)
        .withColumn("predicted_price", expm1(PREDICTION))
    )


@job
def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
    stored: bool = False,
) -> DataFrame:
    """Fit and save a price model, reload it and write predictions for the test listings.

    If ``stored`` is set, reuse the model already saved for the run date without reading the training table.
    """
    run_folder = RunFolder.dated(spark, output_dir, "vehicle_scoring", run_date)
    test_df = read_table(spark, data_dir, "vehicles_test")
    if not stored:
        run_folder.save_model(
            "model", fit_price_model(read_table(spark, data_dir, "vehicles_train"))
        )
    predictions = predict_prices(test_df, run_folder.path("model")).selectExpr(
        "id", "predicted_price AS price"
    )
    return run_folder.write_csv("test_predictions", predictions).withColumnRenamed(
        "price", "predicted_price"
    )
