"""Load delivered CSV files into typed tables and quarantine rejected records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from tabloom.operators.ordering import top_k_per_key
from tabloom.plans import job
from tabloom.plans.catalogue.products import PRODUCT_FIELDS
from tabloom.plans.passengers.manifest import split_id_and_cabin
from tabloom.plans.vehicles.listings import parse_amounts
from tabloom.session import materialize, spread
from tabloom.sources.deliveries import (
    filter_accepted,
    audit_files,
    parse_records,
    refused,
)
from tabloom.sources.outputs import RunDate, RunFolder
from tabloom.sources.schemas import (
    CATALOGUE_SCHEMA,
    EXTRA_VEHICLES_SCHEMA,
    PASSENGERS_SCHEMA,
    SPEND_COLUMNS,
    VEHICLES_SCHEMA,
)
from tabloom.sources.tables import read_table

DATASET_SCHEMAS = {
    "catalogue": CATALOGUE_SCHEMA,
    "vehicles": VEHICLES_SCHEMA,
    "extra": EXTRA_VEHICLES_SCHEMA,
    "passengers": PASSENGERS_SCHEMA,
}

# Format: <travel group>_<passenger number within the group>.
PASSENGER_ID_PATTERN = r"[0-9]+_[0-9]{1,9}"


def _read_dataset_files(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "csv_files")
        .where(col("dataset") == dataset)
        .select("file_id", "body")
    )


def _write_accepted_and_rejected(
    parsed: DataFrame, transform: Callable[[DataFrame], DataFrame], run: RunFolder
) -> DataFrame:
    """Write the transformed accepted records and the rejected records, materializing first to parse only once."""
    parsed = materialize(parsed)
    return run.write_reports(
        {
            "table": lambda: transform(filter_accepted(parsed)),
            "refused": lambda: refused(parsed),
        }
    )["table"]


@job
def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every delivered file for invalid headers, ragged records and duplicate deliveries before loading."""
    return audit_files(
        spread(
            read_table(spark, data_dir, "csv_files").select(
                "file_id", "dataset", "body"
            )
        ),
        DATASET_SCHEMAS,
    )


@job
def catalogue_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
) -> DataFrame:
    """Load the delivered catalogue files, preserving IDs, hex colours and multi-line values verbatim."""
    parsed = parse_records(
        _read_dataset_files(spark, data_dir, "catalogue"),
        CATALOGUE_SCHEMA,
        required=["row_no"],
    )
    run = RunFolder.dated(spark, output_dir, "catalogue_load", run_date)
    return _write_accepted_and_rejected(
        parsed,
        lambda records: records.select("file_id", "row_no", *PRODUCT_FIELDS),
        run,
    )


def _deduplicate_passengers(records: DataFrame) -> DataFrame:
    deduplicated = top_k_per_key(records, ["passenger_id"], ["file_id", "record_no"])
    attribute_cols = [
        "member_no",
        "home_planet",
        "cryo_sleep",
        "deck",
        "deck_num",
        "deck_side",
        "destination",
        "age",
    ]
    return split_id_and_cabin(deduplicated).select(
        "passenger_id", "file_id", *attribute_cols, *SPEND_COLUMNS, "transported"
    )


@job
def passenger_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
) -> DataFrame:
    """Load the delivered passenger files, keeping each passenger's first accepted record and dropping names."""
    files = _read_dataset_files(spark, data_dir, "passengers")
    parsed = parse_records(
        files,
        PASSENGERS_SCHEMA,
        ["passenger_id", "transported"],
        {"passenger_id": PASSENGER_ID_PATTERN},
    )
    return _write_accepted_and_rejected(
        parsed,
        _deduplicate_passengers,
        RunFolder.dated(spark, output_dir, "passenger_load", run_date),
    )


def _add_listing_keys(records: DataFrame) -> DataFrame:
    listing_key = concat_ws(":", "file_id", "record_no").alias("listing_key")
    return parse_amounts(records).select(listing_key, "file_id", *EXTRA_VEHICLES_SCHEMA)


@job
def extra_listing_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
) -> DataFrame:
    """Load the secondary source's listing files, deriving a stable surrogate key from file ID and record number."""
    parsed = parse_records(
        _read_dataset_files(spark, data_dir, "extra"), EXTRA_VEHICLES_SCHEMA
    )
    return _write_accepted_and_rejected(
        parsed,
        _add_listing_keys,
        RunFolder.dated(spark, output_dir, "extra_listing_load", run_date),
    )
