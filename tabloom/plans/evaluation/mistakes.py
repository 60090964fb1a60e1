"""Error analysis for a stored classifier run, comparing correctly classified and misclassified passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tabloom.features.scaling import PrincipalComponents, Standardizer
from tabloom.operators.correlation import cohort_mean_gaps, correlation_matrix
from tabloom.operators.reshape import log1p_columns
from tabloom.plans import job
from tabloom.plans.evaluation.classifier_runs import CALL, TRUTH
from tabloom.plans.passengers.manifest import (
    CORE_FEATURES,
    KEY,
    NUMERIC_COLUMNS,
    read_labelled_passengers,
    scale_core_features,
)
from tabloom.session import materialize
from tabloom.sources.outputs import RunFolder
from tabloom.sources.schemas import SPEND_COLUMNS
from tabloom.sources.tables import read_table

CORRELATION_COLUMNS = [*CORE_FEATURES, TRUTH, CALL]


def read_run_predictions(
    spark: SparkSession, data_dir: str, run_no: int | None = None
) -> DataFrame:
    """Read the deduplicated predictions of one stored run (the latest by default) and add ``is_correct``."""
    predictions = read_table(spark, data_dir, "passenger_runs")
    if run_no is None:
        run_no = predictions.agg(F.max("run_no")).first()[0]
    elif predictions.where(col("run_no") == run_no).isEmpty():
        raise ValueError(f"run {run_no} is not stored")
    run_predictions = (
        predictions.where(col("run_no") == run_no).drop("score").distinct()
    )
    return run_predictions.withColumn("is_correct", col(TRUTH) == col(CALL))


def feature_gaps(predictions: DataFrame, passengers: DataFrame) -> DataFrame:
    """Rank features per model by the difference in means between incorrect and correct predictions."""
    log_transformed = log1p_columns(passengers, SPEND_COLUMNS)
    scaled = (
        Standardizer(NUMERIC_COLUMNS, zero_constants=True)
        .fit(log_transformed)
        .transform(log_transformed)
    )
    return cohort_mean_gaps(
        predictions.join(scaled, KEY), CORRELATION_COLUMNS, "is_correct", ["model_name"]
    )


def cohort_correlations(predictions: DataFrame, passengers: DataFrame) -> DataFrame:
    """Compute correlation matrices per model for the correctly classified and misclassified cohorts."""
    cohorts = predictions.join(
        log1p_columns(passengers, SPEND_COLUMNS), KEY
    ).withColumn("cohort", expr("IF(is_correct, 'right', 'wrong')"))
    return correlation_matrix(
        cohorts, CORRELATION_COLUMNS, ["model_name", "cohort"]
    ).withColumnRenamed("n", "passengers")


def cohort_projection(predictions: DataFrame, passengers: DataFrame) -> DataFrame:
    """Return each prediction with its passenger's first two principal components, fitted on the run's passengers."""
    scaled = scale_core_features(passengers)
    pca = PrincipalComponents(CORE_FEATURES).fit(
        scaled.join(predictions, KEY, "left_semi")
    )
    return pca.transform(predictions.join(scaled, KEY)).select(
        "model_name", *KEY, "pc1", "pc2", TRUTH, CALL, "is_correct"
    )


@job
def error_cohort_correlations(
    spark: SparkSession, data_dir: str, run_no: int | None = None
) -> DataFrame:
    """Compare feature correlations between correctly classified and misclassified passengers."""
    return cohort_correlations(
        read_run_predictions(spark, data_dir, run_no),
        read_labelled_passengers(spark, data_dir),
    )


@job
def error_cohort_projection(
    spark: SparkSession, data_dir: str, run_no: int | None = None
) -> DataFrame:
    """Project a run's passengers onto two principal components to show where misclassifications cluster."""
    return cohort_projection(
        read_run_predictions(spark, data_dir, run_no),
        read_labelled_passengers(spark, data_dir),
    )


@job
def passenger_error_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_no: int | None = None,
) -> DataFrame:
    """Write a stored run's feature gaps, correlations and PCA projection under its run date, and return the gaps."""
    passengers = read_labelled_passengers(spark, data_dir)
    predictions = materialize(read_run_predictions(spark, data_dir, run_no))
    reports = {
        "feature_gaps": lambda: feature_gaps(predictions, passengers),
        "error_cohort_correlations": lambda: cohort_correlations(
            predictions, passengers
        ),
        "error_cohort_projection": lambda: cohort_projection(predictions, passengers),
    }
    run = RunFolder.dated(
        spark,
        output_dir,
        "passenger_errors",
        predictions.agg(F.max("run_date")).first()[0],
    )
    return run.write_reports(reports)["feature_gaps"]
