"""Schema inference for CSV data without a declared schema, based on a full scan.

Spark's built-in inference reads '007' and '000142' as numbers and 'N/A' as a string. Here, values with leading
zeros are not treated as numeric, so IDs and codes remain strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, coalesce, lit, posexplode, when

from tabloom.functions.sql_text import quoted
from tabloom.functions.text import cast_matching
from tabloom.sources.csv_files import CSV_OPTIONS, null_if_missing

INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*+)"

# Candidate types in priority order, with the pattern all non-null values must match. The fallback is string.
CELL_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "bigint": INTEGER_PATTERN,
    "double": rf"{INTEGER_PATTERN}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?",
}


def _is_castable(cell: Column, dtype: str) -> Column:
    """Return whether ``cell`` can be cast to ``dtype``, or null if ``cell`` is null."""
    value = cast_matching(cell, CELL_PATTERNS[dtype], dtype)
    is_valid = (
        coalesce(F.abs(value) < float("inf"), lit(False))
        if dtype == "double"
        else value.isNotNull()
    )
    return when(cell.isNotNull(), is_valid)


def infer_types(
    cells_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group's ``inferred_type`` for the ``cell`` column (string if all null), plus ``extra_aggs``."""
    candidate_types = (
        when(bool_and(_is_castable(F.col("cell"), dtype)), dtype)
        for dtype in CELL_PATTERNS
    )
    return cells_df.groupBy(*group_cols).agg(
        coalesce(*candidate_types, lit("string")).alias("inferred_type"), *extra_aggs
    )


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null and cast the string columns to types inferred in a single pass."""
    cols = [null_if_missing(F.col(quoted(name))) for name in raw_df.columns]
    dtypes = dict(
        infer_types(
            raw_df.select(posexplode(array(*cols)).alias("at", "cell")), ["at"]
        ).collect()
    )
    return raw_df.select(
        *(col.cast(dtypes.get(index, "string")) for index, col in enumerate(cols))
    ).toDF(*raw_df.columns)


def read_schemaless_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files that share a header and infer their schema. A record with the wrong field count fails the job.

    ``multi_line`` allows newlines within fields, but makes the files non-splittable.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    )
    return with_inferred_types(reader.csv(path))
