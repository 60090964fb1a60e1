"""Helpers for validating and selecting columns, and for unioning and unpivoting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, log1p, when
from pyspark.sql.types import BooleanType, NumericType, StringType

from tabloom.functions.sql_text import quoted


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str = "the input"
) -> None:
    """Raise ``MissingColumnsError`` if any of the columns is missing. Only the schema is inspected."""
    present = set(df.columns)
    if missing := [name for name in columns if name not in present]:
        raise MissingColumnsError(
            f"{input_name} lacks required columns: {', '.join(missing)}"
        )


def _columns_of_type(
    df: DataFrame, types: tuple[type, ...], exclude: Sequence[str]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return _columns_of_type(df, (NumericType,), exclude)


def categorical_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the string and boolean columns, in schema order."""
    return _columns_of_type(df, (StringType, BooleanType), exclude)


def log1p_columns(df: DataFrame, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """Apply ln(1+x) to the listed columns that exist, in place or as new ``prefix`` columns. Null for x <= -1."""
    return df.withColumns(
        {prefix + name: log1p(name) for name in columns if name in df.columns}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str = "origin") -> DataFrame:
    """Union named DataFrames, adding a leading column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def _melt(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str],
    sql_type: str,
    variable_col: str,
    value_col: str,
) -> DataFrame:
    cast_exprs = [
        expr(f"CAST({quoted(column)} AS {sql_type}) AS {quoted(column)}")
        for column in columns
    ]
    return df.unpivot(list(id_cols), cast_exprs, variable_col, value_col)


def melt_levels(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``column_name`` and string ``level`` rows, so a single aggregation can cover all columns."""
    return _melt(df, columns, id_cols, "STRING", "column_name", "level")


def melt_measures(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``measure`` and double ``value`` rows, dropping null values."""
    return _melt(df, columns, id_cols, "DOUBLE", "measure", "value").where(
        "value IS NOT NULL"
    )


def level_sort_key(source_df: DataFrame) -> Column:
    """Return the unpivoted ``level`` as a double if its column in ``source_df`` is numeric, otherwise null.

    Ordering by this key and then by ``level`` sorts numbers numerically and strings by code point.
    """
    return when(
        col("column_name").isin(numeric_columns(source_df)), col("level").cast("double")
    )


def melt_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each column pair to a row with the names ``x_name`` and ``y_name`` and the values ``x`` and ``y``."""
    stack_args = ", ".join(
        f"{index}, {quoted(x)}, {quoted(y)}" for index, (x, y) in enumerate(pairs)
    )
    stacked_df = df.selectExpr(
        *map(quoted, id_cols), f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)"
    )
    x_names, y_names = (lit(list(names))[col("pair")] for names in zip(*pairs))
    return stacked_df.select(
        *id_cols, x_names.alias("x_name"), y_names.alias("y_name"), "x", "y"
    )
