"""Parsing and validation of CSV files delivered as table rows, with each file's content in a ``body`` column.

Spark's CSV reader cannot parse multiline fields from a column, and it rewrites any CRLF inside them.
Records and fields are instead split with two regular expressions, which works in both batch and streaming queries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sha2,
    size,
    transform,
    when,
)

from tabloom.functions.text import cast_matching
from tabloom.operators.lookup import attach
from tabloom.session import materialize
from tabloom.sources.csv_files import null_if_missing
from tabloom.sources.schemas import Schema

# Possessive quantifiers prevent backtracking, regardless of file size.
RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
CELL_PATTERN = r'((?:"[^"]*+"|[^",]++)*+),'

# The pattern a field must match to be valid for each data type.
TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,2})?",
    "boolean": r"(?i:true|false)",
}


def _unquote(cell: Column) -> Column:
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def _cells(record: Column) -> Column:
    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(CELL_PATTERN), 1), _unquote
    )


def _split_files(files_df: DataFrame) -> DataFrame:
    """Split ``body`` into an array of ``header`` fields (null for an empty file) and an array of raw ``records``."""
    lines = col("lines")
    return (
        files_df.withColumn(
            "lines",
            regexp_extract_all(coalesce("body", lit("")), lit(RECORD_PATTERN), 0),
        )
        .withColumns(
            {"header": _cells(get(lines, 0)), "records": F.slice(lines, 2, size(lines))}
        )
        .drop("body", "lines")
    )


def _file_rejection_reason(expected_header: Column) -> Column:
    return when(isnull("header"), "empty").when(
        col("header") != expected_header, "bad_header"
    )


def audit_files(files_df: DataFrame, schemas: Mapping[str, Schema]) -> DataFrame:
    """Return each file's status, missing columns, record counts and, for duplicates, the ID of the first copy.

    File bodies are read once and never shuffled, because duplicates are detected by SHA-256 digest.
    """
    expected_header = coalesce(
        *(
            when(col("dataset") == name, lit(list(schema)))
            for name, schema in schemas.items()
        )
    )
    is_readable = expected_header.isNotNull() & isnotnull("header")
    ragged_records = F.filter(
        "records", lambda record: size(_cells(record)) != size("header")
    )
    audit_df = materialize(
        _split_files(files_df.withColumn("digest", sha2("body", 256))).select(
            "file_id",
            "dataset",
            "digest",
            coalesce(
                when(expected_header.isNull(), "unknown"),
                _file_rejection_reason(expected_header),
                lit("ok"),
            ).alias("status"),
            nullif(
                array_join(array_except(expected_header, "header"), ","), lit("")
            ).alias("missing_columns"),
            when(is_readable, size("records"))
            .otherwise(0)
            .cast("bigint")
            .alias("records"),
            when(is_readable, size(ragged_records))
            .otherwise(0)
            .cast("bigint")
            .alias("ragged_records"),
        )
    )
    originals_df = (
        audit_df.dropna(subset="digest")
        .groupBy("dataset", "digest")
        .agg(when(count("*") > 1, F.min("file_id")).alias("original"))
        .dropna(subset="original")
    )
    return (
        attach(audit_df, originals_df, ["dataset", "digest"])
        .withColumn(
            "repeat_of", when(col("original") < col("file_id"), col("original"))
        )
        .drop("digest", "original")
    )


def parse_records(
    files_df: DataFrame,
    schema: Schema,
    required: Sequence[str] = (),
    patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one typed row per record, with file metadata, ``record_no``, ``record`` and any rejection ``reason``.

    A file whose header does not exactly match the schema yields a single rejected row. A record is rejected if it
    has the wrong field count, a ``required`` field is missing, or a field is invalid for its data type. Entries in
    ``patterns`` override the default type pattern for their column.
    """
    metadata_cols = [name for name in files_df.columns if name != "body"]
    records_df = (
        _split_files(files_df)
        .withColumn("file_fault", _file_rejection_reason(lit(list(schema))))
        .select(
            *metadata_cols,
            "file_fault",
            posexplode_outer(when(isnull("file_fault"), col("records"))).alias(
                "position", "record"
            ),
        )
        .where("file_fault IS NOT NULL OR record IS NOT NULL")
        .withColumn("cells", transform(_cells(col("record")), null_if_missing))
    )
    typed_cols = []
    errors = [col("file_fault"), when(size("cells") != len(schema), "wrong_cell_count")]
    for index, (name, dtype) in enumerate(schema.items()):
        cell = value = get("cells", index)
        if name in required:
            errors.append(when(cell.isNull(), f"missing_{name}"))
        if pattern := (patterns or {}).get(name, TYPE_PATTERNS.get(dtype)):
            value = cast_matching(cell, pattern, dtype)
            errors.append(when(cell.isNotNull() & value.isNull(), f"malformed_{name}"))
        typed_cols.append(value.alias(name))
    record_no = (col("position") + 1).alias("record_no")
    return records_df.select(
        *metadata_cols,
        record_no,
        *typed_cols,
        "record",
        coalesce(*errors).alias("reason"),
    )


def parse_schemaless_records(files_df: DataFrame) -> DataFrame:
    """Like ``parse_records``, but for arbitrary headers: ``cells`` maps each column name to its string value.

    Each file also yields a placeholder row with a null ``record_no`` and all-null cells. A file rejected for a missing
    header or an empty or duplicate column name yields only that row. Records with the wrong field count are rejected.
    """
    metadata_cols = [name for name in files_df.columns if name != "body"]
    header_error = (
        when(isnull("header"), "empty")
        .when(array_contains("header", ""), "empty_name")
        .when(size(array_distinct("header")) < size("header"), "repeated_name")
    )
    placeholder = array(lit(None).cast("string"))
    padded_records = when(
        isnull("file_fault"), concat(placeholder, "records")
    ).otherwise(placeholder)
    null_cells = array_repeat(placeholder[0], size("header"))
    return (
        _split_files(files_df)
        .withColumn("file_fault", header_error)
        .select(
            *metadata_cols,
            "header",
            "file_fault",
            posexplode(padded_records).alias("position", "record"),
        )
        .withColumn(
            "texts",
            coalesce(transform(_cells(col("record")), null_if_missing), null_cells),
        )
        .withColumn(
            "reason",
            coalesce(
                "file_fault", when(size("texts") != size("header"), "wrong_cell_count")
            ),
        )
        .select(
            *metadata_cols,
            nullif("position", lit(0)).alias("record_no"),
            when(isnull("reason"), map_from_arrays("header", "texts")).alias("cells"),
            when(isnotnull("reason"), col("record")).alias("record"),
            "reason",
        )
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the typed records from ``parse_records`` that passed validation."""
    return parsed_df.where("reason IS NULL").drop("record", "reason")


def refused(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files (null ``record_no``) and records from ``parse_records``, with their reasons."""
    return parsed_df.where("reason IS NOT NULL").select(
        "file_id", "record_no", "reason", "record"
    )
