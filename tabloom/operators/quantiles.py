"""Exact and approximate quartiles, and the summary statistics built on them.

Spark's exact ``percentile`` holds all of a group's distinct values in one task. This module counts values first and
derives quantiles from distributed cumulative counts, so it scales to groups of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, percentile_approx, when

from tabloom.functions.sql_text import double, quoted
from tabloom.operators.lookup import attach
from tabloom.operators.ordering import running_totals
from tabloom.session import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Outlier fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

# The relative rank error of approximate quartiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000


def quantile(fraction: float, value_col: str = "value", count_col: str = "n") -> Column:
    """Return an aggregate that computes a linearly interpolated quantile from ``running_totals`` of value counts."""
    position = f"({quoted(count_col + '_total')} - 1) * {double(fraction)}"
    lower, upper = (
        f"min(IF({quoted(count_col + '_upto')} > greatest({round_fn}({position}), 0), double({quoted(value_col)}), NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + max({position} - floor({position})) * ({upper} - {lower})")


def count_values(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the row count ``n`` for each non-null ``value`` per group."""
    return (
        df.dropna(subset=value_col)
        .groupBy(*group_cols, col(value_col).alias("value"))
        .agg(count("*").alias("n"))
    )


def describe_counts(
    counts_df: DataFrame, group_cols: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute the same statistics as ``describe`` from pre-aggregated value counts."""
    cumulative_df = running_totals(
        counts_df.selectExpr("*", "n * double(value) AS mass"),
        group_cols,
        ["value"],
        ["n", "mass"],
    )
    sum_of_squares = "sum(IF(n = n_total, 0, n * pow(value - mass_total / n_total, 2)))"
    return cumulative_df.groupBy(*group_cols).agg(
        expr("sum(n) AS n"),
        expr("max(mass_total / n_total) AS mean"),
        expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS std"),
        expr("double(min(value)) AS min_value"),
        *(quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
        expr("double(max(value)) AS max_value"),
        *extra_aggs,
    )


def describe(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute count ``n``, ``mean``, sample ``std``, min, max and exact quartiles of the non-null values per group.

    ``extra_aggs`` are additional aggregates, evaluated over each distinct ``value`` and its count ``n``.
    """
    return describe_counts(
        count_values(df, group_cols, value_col), group_cols, extra_aggs
    )


def upper_fence(df: DataFrame, value_col: str) -> float | None:
    """Return the upper IQR outlier threshold, or None if there are no non-null values."""
    return (
        describe(df, [], value_col)
        .selectExpr(f"q3 + {double(IQR_MULTIPLIER)} * (q3 - q1)")
        .first()[0]
    )


def approximate_quartiles(value_col: str) -> list[Column]:
    """Return ``q1``, ``median`` and ``q3`` aggregates computed from one fixed-size, mergeable sketch."""
    sketch = percentile_approx(value_col, list(QUARTILES.values()), SKETCH_ACCURACY)
    return [
        sketch[index].cast("double").alias(name) for index, name in enumerate(QUARTILES)
    ]


def clip_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clip each column to its approximate IQR fences. Columns with an IQR of zero are left unchanged."""
    quartiles = df.approxQuantile(list(columns), [0.25, 0.75], 1 / SKETCH_ACCURACY)
    clipped_cols = {}
    for name, (q1, q3) in zip(columns, (pair or (0, 0) for pair in quartiles)):
        if margin := IQR_MULTIPLIER * (q3 - q1):
            value = col(name)
            lower = q1 - margin
            upper = q3 + margin
            clipped_cols[name] = (
                when(value < lower, lower).when(value > upper, upper).otherwise(value)
            )
    return df.withColumns(clipped_cols)


def _aggregate_box_stats(
    counts_df: DataFrame, quartiles_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    margin = f"({double(IQR_MULTIPLIER)} * (q3 - q1) + {double(FENCE_TOLERANCE)})"
    within_fences = f"value BETWEEN q1 - {margin} AND q3 + {margin}"
    return (
        attach(counts_df, quartiles_df.select(*group_cols, *QUARTILES), group_cols)
        .groupBy(*group_cols)
        .agg(
            expr("sum(n) AS n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            expr(f"min(IF({within_fences}, value, NULL)) AS low_whisker"),
            expr(f"max(IF({within_fences}, value, NULL)) AS high_whisker"),
            expr(f"sum(IF({within_fences}, 0, n)) AS outliers"),
        )
    )


def box_stats(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute box plot statistics per group: count ``n``, exact quartiles, whiskers and outlier count."""
    counts_df = materialize(count_values(df, group_cols, value_col))
    return _aggregate_box_stats(
        counts_df, describe_counts(counts_df, group_cols), group_cols
    )


def approximate_box_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Approximate ``box_stats`` in two scans without sorting.

    Quartiles come from a sketch; whiskers and outlier counts are exact with respect to those quartiles.
    """
    values_df = df.dropna(subset=value_col).select(
        *group_cols, col(value_col).alias("value"), lit(1).alias("n")
    )
    return _aggregate_box_stats(
        values_df,
        values_df.groupBy(*group_cols).agg(*approximate_quartiles("value")),
        group_cols,
    )
