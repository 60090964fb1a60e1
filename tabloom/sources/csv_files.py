"""Readers for CSV files on a file system."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabloom.operators.reshape import require_columns
from tabloom.sources.schemas import Schema

# Strings that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "None", "null")

# RFC 4180 quoting (quotes are escaped by doubling), with no whitespace trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~cell.isin(*MISSING_TOKENS), cell)


def snake_case(name: str) -> str:
    """Convert a column name such as 'HomePlanet' or 'VRDeck' to snake_case, matching the schemas."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name).lower()


def read_csv_text(
    spark: SparkSession, path: str, schema: Schema, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with all columns as strings. An unnamed first column is renamed to the schema's first (key) column.

    ``multi_line`` allows newlines within fields, but makes the files non-splittable.
    """
    raw_df = spark.read.options(**CSV_OPTIONS, multiLine=multi_line).csv(path)
    return raw_df.toDF(*map(snake_case, raw_df.columns)).withColumnRenamed(
        "_c0", next(iter(schema))
    )


def cast_to_schema(raw_df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by name and cast them. A value that cannot be cast fails the job."""
    require_columns(raw_df, schema)
    return raw_df.select(
        *(
            null_if_missing(col(name)).cast(dtype).alias(name)
            for name, dtype in schema.items()
        )
    )


def read_csv(
    spark: SparkSession, path: str, schema: Schema, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema, so that IDs and hex colours are never inferred as numbers."""
    return cast_to_schema(read_csv_text(spark, path, schema, multi_line), schema)
