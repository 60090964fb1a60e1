"""Column expressions for arithmetic features and feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    expr,
    lit,
    struct,
    when,
    zip_with,
)

from tabloom.functions.sql_text import quoted


def row_sum(columns: Sequence[str]) -> Column:
    """Sum the columns in the given order. The result is null if any input is null."""
    return expr(" + ".join(map(quoted, columns)))


def floor_bucket(value: Column, width: int) -> Column:
    """Bucket an integer by exact floor division by ``width``, so -1 falls in bucket -1."""
    return call_function("div", value, lit(width)) - (value % width < 0).cast("int")


def calendar_year(value: Column) -> Column:
    """Return the value if it is a four-digit year, otherwise null."""
    return when(value.between(1000, 9999), value)


def feature_array(columns: Sequence[str]) -> Column:
    """Combine numeric and boolean columns into an ``array<double>``, the input format of every estimator."""
    return expr(
        f"CAST(array({', '.join(f'double({quoted(name)})' for name in columns)}) AS ARRAY<DOUBLE>)"
    )


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two equal-length arrays."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from arrays of ascending indices and their values.

    Spark cannot cast a struct to a vector, so the struct is passed through an identity Arrow UDF.
    """

    @arrow_udf(VectorUDT())
    def as_vector(struct_array: pa.Array) -> pa.Array:
        return struct_array

    type_tag = lit(0).cast("byte").alias("type")
    return as_vector(
        struct(
            type_tag,
            lit(size).alias("size"),
            indices.alias("indices"),
            values.alias("values"),
        )
    )
