"""Data profiling jobs that run across the input tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabloom.operators import profile
from tabloom.operators.histograms import density_curves
from tabloom.operators.reshape import log1p_columns, union_tagged
from tabloom.plans import job
from tabloom.session import run_concurrently
from tabloom.sources.tables import read_table


def _report_per_table(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def build_report(table_name: str) -> DataFrame:
        return report_fn(read_table(spark, data_dir, table_name))

    reports = run_concurrently(
        spark, [partial(build_report, name) for name in table_names]
    )
    return union_tagged(dict(zip(table_names, reports)), "table_name")


@job
def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column of the training tables as categorical, high-cardinality or numeric."""
    return _report_per_table(
        spark,
        data_dir,
        ["catalogue", "vehicles_train", "passengers_train"],
        profile.column_roles,
    )


@job
def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each input column and the rows with no nulls in each table."""
    table_names = [
        "catalogue",
        "vehicles_train",
        "vehicles_test",
        "vehicles_extra",
        "passengers_train",
        "passengers_test",
    ]
    return _report_per_table(spark, data_dir, table_names, profile.missing_values)


def _price_densities(table: DataFrame) -> DataFrame:
    return density_curves(
        log1p_columns(table, ["price"], "log_"), ["price", "log_price"]
    )


@job
def price_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves of price and log price for products and vehicles."""
    return _report_per_table(
        spark, data_dir, ["catalogue", "vehicles_train"], _price_densities
    )
