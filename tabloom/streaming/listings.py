"""Streaming jobs for vehicle listings. Each job resumes from its checkpoint when rerun with the same ``output_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabloom.plans import job
from tabloom.plans.vehicles.scoring import fit_price_model, predict_prices
from tabloom.session import get_default_output_dir
from tabloom.sources.deliveries import filter_accepted, parse_records, refused
from tabloom.sources.outputs import RunFolder
from tabloom.sources.paths import exists
from tabloom.sources.schemas import VEHICLES_SCHEMA
from tabloom.sources.tables import read_table, stream_table
from tabloom.streaming.keyed_table import (
    KeyedTable,
    process_available_batches,
    write_batch,
)


@job
def vehicle_csv_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of delivered CSV files into the training listings, quarantining rejected files and records.

    Each listing keeps its most recently exported record, so late and duplicate deliveries are safe.
    """
    base_dir = f"{output_dir or get_default_output_dir(spark)}/vehicle_upsert"
    files_df = stream_table(spark, data_dir, "csv_files").where(
        col("dataset") == "vehicles"
    )
    parsed_df = parse_records(
        files_df.select("file_id", "exported_at", "body"),
        VEHICLES_SCHEMA,
        required=["id", "price"],
    )
    table = KeyedTable(
        spark,
        f"{base_dir}/table",
        filter_accepted(parsed_df).schema,
        ["id"],
        ["exported_at", "file_id", "record_no"],
    )
    table.start_from(read_table(spark, data_dir, "vehicles_train"))

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_df.persist()
        try:
            table.upsert(filter_accepted(batch_df), batch_no)
            write_batch(refused(batch_df), f"{base_dir}/refused", batch_no)
        finally:
            batch_df.unpersist()

    process_available_batches(parsed_df, base_dir, process_batch, mode="append")
    return table.read().select(*VEHICLES_SCHEMA, "file_id")


@job
def stream_vehicle_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, version: int = 1
) -> DataFrame:
    """Score each incoming listing exactly once, using a price model saved before the first micro-batch.

    A version's model is never retrained. A new version trains a new model and scores all listings into a separate table.
    """
    run = RunFolder.versioned(spark, output_dir, "vehicle_prices", version)
    listings_df = stream_table(spark, data_dir, "vehicles_test")
    if not exists(spark, run.path("checkpoint")):
        run.save_model(
            "model", fit_price_model(read_table(spark, data_dir, "vehicles_train"))
        )
    predictions_df = predict_prices(listings_df, run.path("model")).select(
        "id", "brand", "model", "predicted_price"
    )
    writer = predictions_df.writeStream.format("parquet").option(
        "checkpointLocation", run.path("checkpoint")
    )
    writer.trigger(availableNow=True).start(run.path("table")).awaitTermination()
    return spark.read.schema(predictions_df.schema).parquet(run.path("table"))
