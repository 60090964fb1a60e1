"""Evaluate and persist the validation predictions of stored classifier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, desc, isnotnull

from tabloom.operators import metrics
from tabloom.operators.ordering import place
from tabloom.plans import job
from tabloom.session import (
    collect_bounded,
    get_default_output_dir,
    new_scratch_path,
    materialize,
)
from tabloom.sources.outputs import RunDate, RunFolder
from tabloom.sources.prediction_stores import ValidationRunStore
from tabloom.sources.tables import read_table

MODEL_KEY = ["run_no", "model_name"]
TRUTH = "true_transport"
CALL = "predicted_transport"

MAX_RUNS = 10_000


def _read_scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated predictions, filling null scores with the predicted label as 0 or 1."""
    predictions = read_table(spark, data_dir, "passenger_runs").distinct()
    return predictions.select(
        *MODEL_KEY,
        TRUTH,
        CALL,
        coalesce("score", col(CALL).cast("double")).alias("score"),
    )


@job
def classifier_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
) -> DataFrame:
    """Write each stored model's confusion matrix, accuracy, log loss and AUROC, and flag the best model per run."""
    predictions = materialize(_read_scored_predictions(spark, data_dir))
    model_metrics = predictions.groupBy(*MODEL_KEY).agg(
        *metrics.confusion_counts(TRUTH, CALL),
        metrics.accuracy(TRUTH, CALL).alias("accuracy"),
        metrics.log_loss(TRUTH, "score").alias("log_loss"),
    )
    auroc_df = metrics.auroc_scores(predictions, MODEL_KEY, TRUTH, "score").selectExpr(
        *MODEL_KEY, "score AS auroc"
    )
    is_best = (place([desc("auroc"), "model_name"], ["run_no"]) == 1) & isnotnull(
        "auroc"
    )
    report = materialize(
        model_metrics.join(auroc_df, MODEL_KEY).withColumn("is_best", is_best)
    )
    RunFolder.dated(spark, output_dir, "classifier_metrics", run_date).write_csv(
        "metrics", report
    )
    return report


@job
def classifier_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of every stored model, with one point per distinct score."""
    return metrics.roc_curves(
        _read_scored_predictions(spark, data_dir), MODEL_KEY, TRUTH, "score"
    )


@job
def dated_run_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write runs partitioned by date and model, with later runs overwriting earlier ones, and summarise the store."""
    store = ValidationRunStore(
        spark, f"{output_dir or get_default_output_dir(spark)}/validation_runs"
    )
    source_df = read_table(spark, data_dir, "passenger_runs")
    staging_path = new_scratch_path(spark)
    # Stage the input partitioned by run, so it is scanned once and each run reads only its own partition.
    source_df.write.parquet(staging_path, partitionBy="run_no")
    predictions = (
        spark.read.schema(source_df.schema)
        .parquet(staging_path)
        .select(*source_df.columns)
    )
    for (run_no,) in sorted(
        collect_bounded(
            predictions.select("run_no").distinct(), MAX_RUNS, "runs to file at once"
        )
    ):
        store.write(predictions.where(col("run_no") == run_no))
    return (
        store.read()
        .groupBy("run_date", "model_name", "run_no")
        .agg(
            count("*").alias("passengers"),
            count_if(col(TRUTH) != col(CALL)).alias("wrong"),
        )
    )
