"""Input table readers. A table is a file or directory at ``<data_dir>/<name>.parquet`` or ``<data_dir>/<name>.csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.operators.reshape import require_columns, union_tagged
from tabloom.sources.csv_files import read_csv_text, cast_to_schema
from tabloom.sources.paths import exists
from tabloom.sources.schemas import (
    OPTIONAL_COLUMNS,
    TABLE_SCHEMAS,
    Schema,
    to_ddl,
    omit_columns,
)

# Tables whose fields contain newlines.
MULTI_LINE_TABLES = ("catalogue", "csv_files")


def _validate_schema(df: DataFrame, name: str) -> Schema:
    schema = omit_columns(
        TABLE_SCHEMAS[name], *(set(OPTIONAL_COLUMNS) - set(df.columns))
    )
    require_columns(df, schema, name)
    return schema


def read_table(
    spark: SparkSession, data_dir: str, name: str, stored_types: bool = False
) -> DataFrame:
    """Read a table with its declared schema, failing before any rows are read if a required column is missing.

    ``stored_types`` reads a Parquet table with its file schema instead, for reports that inspect the data as stored.
    """
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if not exists(spark, parquet_path) and exists(spark, csv_path):
        csv_df = read_csv_text(
            spark, csv_path, TABLE_SCHEMAS[name], multi_line=name in MULTI_LINE_TABLES
        )
        return cast_to_schema(csv_df, _validate_schema(csv_df, name))
    parquet_df = spark.read.parquet(parquet_path)
    return (
        parquet_df
        if stored_types
        else spark.read.schema(to_ddl(_validate_schema(parquet_df, name))).parquet(
            parquet_path
        )
    )


def read_train_and_test(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Union ``<dataset>_train`` and ``<dataset>_test``, adding an ``origin`` column with each row's split."""
    return union_tagged(
        {
            origin: read_table(spark, data_dir, f"{dataset}_{origin}")
            for origin in ("train", "test")
        }
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet table as a stream with its declared schema. Files added later are picked up in new micro-batches."""
    schema = read_table(spark, data_dir, name).schema
    # The file source requires a directory or a glob. The braces make the path a glob that also matches a single file.
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
