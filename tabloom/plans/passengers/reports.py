"""Exploratory reports comparing transported and non-transported passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.operators.histograms import density_curves, histograms, pair_grid
from tabloom.operators.profile import crosstabs, value_counts
from tabloom.operators.quantiles import box_stats
from tabloom.operators.reshape import log1p_columns, melt_measures
from tabloom.plans import job
from tabloom.plans.passengers.manifest import (
    CATEGORICAL_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    read_labelled_passengers,
)
from tabloom.sources.outputs import RunDate, RunFolder
from tabloom.sources.schemas import SPEND_COLUMNS

CROSSTAB_PAIRS = [
    *((name, LABEL) for name in CATEGORICAL_COLUMNS),
    ("home_planet", "cryo_sleep"),
]


def _box_stats_by_label(passengers: DataFrame) -> DataFrame:
    long_df = melt_measures(
        log1p_columns(passengers, [*SPEND_COLUMNS, "total_spend"]),
        [*NUMERIC_COLUMNS, "total_spend"],
        [LABEL],
    )
    return box_stats(long_df, ["measure", LABEL], "value").withColumnRenamed(
        "n", "passengers"
    )


def _numeric_pair_grid(passengers: DataFrame) -> DataFrame:
    return pair_grid(passengers, NUMERIC_COLUMNS).withColumnRenamed("n", "passengers")


@job
def passenger_boxes_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for age and each log spend column, grouped by ``transported``."""
    return _box_stats_by_label(read_labelled_passengers(spark, data_dir))


@job
def passenger_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair plot data: a 50x50 histogram for each pair among age and the log spend columns."""
    return _numeric_pair_grid(
        log1p_columns(read_labelled_passengers(spark, data_dir), SPEND_COLUMNS)
    )


@job
def passenger_spend_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of total spend on the linear and log scales."""
    counts = histograms(
        read_labelled_passengers(spark, data_dir), ["total_spend", "log_total_spend"]
    )
    return counts.withColumnRenamed("n", "passengers")


@job
def passenger_explore_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
) -> DataFrame:
    """Write all exploratory passenger reports and return the crosstabs of the categorical columns."""
    passengers = read_labelled_passengers(spark, data_dir)
    log_df = log1p_columns(passengers, SPEND_COLUMNS)
    crosstab_columns = [
        "row_column",
        "other_column",
        "row_level",
        "other_level",
        "passengers",
    ]
    reports = {
        "passenger_boxes_by_outcome": lambda: _box_stats_by_label(passengers),
        "two_way_counts": lambda: crosstabs(passengers, CROSSTAB_PAIRS).toDF(
            *crosstab_columns
        ),
        "label_counts": lambda: value_counts(passengers, LABEL),
        "raw_pair_grid": lambda: _numeric_pair_grid(passengers),
        "log_pair_grid": lambda: _numeric_pair_grid(log_df),
        "densities": lambda: density_curves(
            passengers, [*NUMERIC_COLUMNS, *(f"log_{name}" for name in SPEND_COLUMNS)]
        ),
        "passenger_spend_histograms": lambda: passenger_spend_histograms(
            spark, data_dir
        ),
    }
    return RunFolder.dated(
        spark, output_dir, "passenger_explore", run_date
    ).write_reports(reports)["two_way_counts"]
