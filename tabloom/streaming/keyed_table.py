"""A Parquet table that supports streaming upserts by key."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from tabloom.operators.lookup import join_null_safe
from tabloom.operators.ordering import top_k_per_key
from tabloom.sources.paths import exists, glob_paths

BATCHES_PER_SNAPSHOT = 100


def write_batch(rows: DataFrame, path: str, batch_no: int) -> None:
    """Write a micro-batch to its own partition. A replayed batch overwrites it, so the write is idempotent."""
    batch_df = rows.withColumn("batch_no", lit(batch_no))
    batch_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", "batch_no"
    )


def process_available_batches(
    stream_df: DataFrame,
    base_dir: str,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "update",
) -> None:
    """Run ``batch_fn`` on each available micro-batch, then stop. Later calls resume from the checkpoint in ``base_dir``."""
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", f"{base_dir}/checkpoint")
    )
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table made of a snapshot and the rows changed by each later batch.

    Upsert cost therefore depends on batch size rather than table size, and periodic compaction into a new snapshot
    keeps reads cheap. For each key, the version with the highest values in the ``recency`` columns is current.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    recency: Sequence[str] = ("batch_no",)

    def start_from(self, rows: DataFrame) -> None:
        """Write the initial snapshot unless it already exists. Columns missing from ``rows`` are read as null."""
        self._write_snapshot(rows, before=0)

    def upsert(self, rows: DataFrame, batch_no: int) -> None:
        """Write a micro-batch's inserted and updated rows."""
        write_batch(rows, f"{self.path}/changes", batch_no)
        if (batch_no + 1) % BATCHES_PER_SNAPSHOT == 0:
            self._write_snapshot(self.read(), before=batch_no + 1)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        success_markers = glob_paths(self.spark, f"{self._snapshot('*')}/_SUCCESS")
        before = max(
            (int(re.search(r"(\d+)/_SUCCESS$", path)[1]) for path in success_markers),
            default=0,
        )
        changes_df = self._versions(f"{self.path}/changes").where(
            col("batch_no") >= before
        )
        if not success_markers:
            return self._latest(changes_df)
        snapshot_df = self._versions(self._snapshot(before))
        changed_keys_df = changes_df.select(*self.keys).distinct()
        matched_df, unmatched_df = (
            join_null_safe(snapshot_df, changed_keys_df, self.keys, how)
            for how in ("left_semi", "left_anti")
        )
        return self._latest(changes_df.unionByName(matched_df)).unionByName(
            unmatched_df.drop("batch_no")
        )

    def _snapshot(self, before: int | str) -> str:
        return f"{self.path}/snapshots/before_batch={before}"

    def _write_snapshot(self, rows: DataFrame, before: int) -> None:
        if not exists(self.spark, f"{self._snapshot(before)}/_SUCCESS"):
            rows.write.parquet(self._snapshot(before), "overwrite")

    def _versions(self, directory: str) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("batch_no", "long")
        )
        return reader.parquet(*([directory] if exists(self.spark, directory) else []))

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return top_k_per_key(
            versions_df, self.keys, [desc(name) for name in self.recency]
        ).drop("batch_no")


def upsert_aggregate(
    agg_df: DataFrame, keys: Sequence[str], base_dir: str
) -> DataFrame:
    """Upsert a streaming aggregation's updated groups for each available micro-batch, and return the resulting table."""
    table = KeyedTable(agg_df.sparkSession, f"{base_dir}/table", agg_df.schema, keys)
    process_available_batches(agg_df, base_dir, table.upsert)
    return table.read()
