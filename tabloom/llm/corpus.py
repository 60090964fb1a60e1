"""Shared helpers for corpus operators: text columns, vectorized NumPy processing, and annotation joins."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tabloom.llm.sieve import mark_bloom_matches
from tabloom.operators import lookup
from tabloom.session import new_scratch_path, materialize
from tabloom.sources.paths import total_bytes

T = TypeVar("T")

# Bytes of text a task processes at a time. A chunk may exceed this by the one document that crosses the limit.
CHUNK_BYTES = 1 << 20

# By default, an Arrow batch can use 64 MB of JVM off-heap memory, and another 64 MB in each Python worker.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Target bytes per task when reading a materialized result. Partitions are smaller if cores would otherwise idle.
TASK_BYTES = 8 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced, so it is safe to decode."""
    return make_valid_utf8(text_or_empty())


def text_digest() -> Column:
    """Return the SHA-256 digest of the text as a binary column."""
    return unhex(sha2(text_or_empty(), 256))


def document_key() -> dict[str, Column]:
    """Return a composite key that distinguishes documents even when ids are null or duplicated."""
    return {"doc_id": col("doc_id").cast("long"), "text_hash": F.hash(text_or_empty())}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:8]}"


def _coalesce_by_size(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    return df.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            total_bytes(spark, path) // TASK_BYTES + 1,
            2,
        )
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and coalesce it to a partition count based on its size on disk.

    Intermediate results shrink with each iteration, while the session's shuffle partitions are sized for the corpus.
    """
    materialized_df = materialize(df)
    return _coalesce_by_size(
        materialized_df,
        materialized_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``store``, but write to Parquet. Use this for iterative self-joins.

    A checkpoint retains the optimizer's size estimate, which each self-join squares. After about eight iterations
    the estimate has a million digits and query planning stalls. Reading from Parquet resets it to the size on disk.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return _coalesce_by_size(df.sparkSession.read.schema(df.schema).parquet(path), path)


def join_annotations(
    docs: DataFrame, annotations: DataFrame, on: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join ``annotations``, which has one row per key, to the documents without ambiguous column names.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    ``on`` maps each join key in ``annotations`` to an expression over ``docs``; the comparison is null-safe. The
    annotations are materialized and their size is measured. A small table is broadcast to avoid shuffling text. For
    a larger one, a Bloom filter is broadcast instead and only the documents that pass it are shuffled. That join is
    isolated between shuffles, so adaptive query execution can split skewed partitions.
    """
    return join_materialized(docs, lookup.Lookup.of(annotations), on, how)


def join_materialized(
    docs: DataFrame, lookup_table: lookup.Lookup, on: Mapping[str, Column], how: str
) -> DataFrame:
    """Like ``join_annotations``, but for an already materialized table of known size."""
    left_aliases = {name: temp_column_name(name) for name in on}
    right_aliases = {
        name: temp_column_name(name) for name in lookup_table.table.columns
    }
    lookup_df = lookup_table.table.withColumnsRenamed(right_aliases)
    keyed_df = docs.withColumns(
        {left_aliases[name]: value for name, value in on.items()}
    )
    join_conditions = [
        col(left_aliases[name]).eqNullSafe(col(right_aliases[name])) for name in on
    ]
    if lookup_table.size <= lookup.BROADCAST_BYTES:
        joined_df = keyed_df.join(lookup_df.hint("broadcast"), join_conditions, how)
    else:
        match_col = temp_column_name("possible")
        flagged_df = mark_bloom_matches(
            keyed_df,
            list(map(col, left_aliases.values())),
            lookup_table.table.select(*on),
            match_col,
        )
        joined_df = (
            flagged_df.where(col(match_col))
            .drop(match_col)
            .join(lookup_df.hint("merge"), join_conditions, how)
        )
        if how in ("left", "left_anti"):
            joined_df = joined_df.unionByName(
                flagged_df.where(~col(match_col)).drop(match_col),
                allowMissingColumns=True,
            )
    added_columns = {
        name: col(alias)
        for name, alias in right_aliases.items()
        if name not in on and alias in joined_df.columns
    }
    return joined_df.withColumns(added_columns).drop(
        *left_aliases.values(), *right_aliases.values()
    )


def _make_broadcast_loader(broadcast_var: Broadcast) -> Callable[[], T]:
    cache = []

    def load() -> T:
        if not cache:
            cache.append(pickle.loads(broadcast_var.value))
        return cache[0]

    return load


def broadcast(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size along with its class. Return a loader that unpickles it once per task."""
    return _make_broadcast_loader(
        spark.sparkContext.broadcast(cloudpickle.dumps(value))
    )


@contextmanager
def briefly_broadcast(spark: SparkSession, value: T) -> Iterator[Callable[[], T]]:
    """Like ``broadcast``, but destroy the variable on exit. Dependent results must be materialized inside the block."""
    broadcast_var = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    try:
        yield _make_broadcast_loader(broadcast_var)
    finally:
        broadcast_var.destroy()


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // CHUNK_BYTES
    return (
        slice(*bounds)
        for bounds in pairwise([0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)])
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch to produce the columns of ``schema``.

    Batches with a ``text`` column are split into small chunks. Sets ``BATCH_BYTES_CONF`` on the session if unset.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                _chunk_slices(batch["text"])
                if "text" in batch.schema.names
                else [slice(None)]
            ):
                yield pa.record_batch(list(func(batch[chunk])), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    func: Callable[..., Sequence], result_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that calls it on small chunks of the text column and any additional columns."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in _chunk_slices(columns[0])
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return arrow_udf(apply_in_chunks, result_type)
