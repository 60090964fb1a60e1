"""Streaming aggregations that incrementally update monitoring statistics.

Each job processes the files added since its last run with the same ``output_dir``. No watermarks are set, so late
data is never dropped and the result always matches a batch query over the full input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, log1p

from tabloom.operators.metrics import accuracy, confusion_counts
from tabloom.operators.profile import level_counts
from tabloom.plans import job
from tabloom.plans.catalogue.products import classify_products, filter_valid_products
from tabloom.plans.evaluation.classifier_runs import CALL, MODEL_KEY, TRUTH
from tabloom.session import get_default_output_dir, materialize
from tabloom.sources.tables import read_table, stream_table
from tabloom.streaming.keyed_table import upsert_aggregate

MONITORED_COLUMNS = [
    "brand",
    "model",
    "model_year",
    "fuel_type",
    "transmission",
    "ext_col",
    "int_col",
    "accident",
]


@job
def stream_category_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update price statistics by category and gender during a catalogue scrape."""
    products_df = filter_valid_products(stream_table(spark, data_dir, "catalogue"))
    keys = ["category", "gender"]
    stats_df = (
        classify_products(products_df, read_table(spark, data_dir, "category_keywords"))
        .groupBy(*keys)
        .agg(
            count("*").alias("products"),
            avg("price").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            avg(log1p("price")).alias("mean_log_price"),
        )
    )
    return upsert_aggregate(
        stats_df, keys, f"{output_dir or get_default_output_dir(spark)}/category_prices"
    )


@job
def stream_confusion_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each classifier run's confusion matrix and accuracy from deduplicated predictions.

    Duplicates can arrive at any time, so every prediction key stays in the state store. ``build_session`` configures
    the RocksDB state store, which allows state to exceed available memory.
    """
    predictions_df = (
        stream_table(spark, data_dir, "passenger_runs")
        .drop("score")
        .dropDuplicates(["passenger_id", *MODEL_KEY])
    )
    keys = ["run_date", *MODEL_KEY]
    counts_df = predictions_df.groupBy(*keys).agg(
        *confusion_counts(TRUTH, CALL), accuracy(TRUTH, CALL).alias("accuracy")
    )
    return upsert_aggregate(
        counts_df,
        keys,
        f"{output_dir or get_default_output_dir(spark)}/confusion_counts",
    )


@job
def stream_level_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor incoming listings for unseen categorical levels and frequency drift relative to the training data."""
    keys = ["column_name", "level"]
    train_df = read_table(spark, data_dir, "vehicles_train")
    agg_df = level_counts(
        stream_table(spark, data_dir, "vehicles_test"), MONITORED_COLUMNS
    )
    stream_counts_df = materialize(
        upsert_aggregate(
            agg_df, keys, f"{output_dir or get_default_output_dir(spark)}/level_drift"
        )
    )
    # The counts include nulls, so each row is counted exactly once per column.
    stream_row_count = (stream_counts_df.agg(F.sum("n")).first()[0] or 0) // len(
        MONITORED_COLUMNS
    )
    train_counts_df = level_counts(train_df, MONITORED_COLUMNS).withColumnRenamed(
        "n", "train_rows"
    )
    return (
        stream_counts_df.dropna()
        .withColumnRenamed("n", "stream_rows")
        .join(train_counts_df, keys, "left")
        .fillna(0, "train_rows")
        .selectExpr(
            "*",
            f"try_divide(stream_rows, {stream_row_count}) AS stream_share",
            f"try_divide(train_rows, {train_df.count()}) AS train_share",
            "train_rows = 0 AS is_unseen",
        )
    )
