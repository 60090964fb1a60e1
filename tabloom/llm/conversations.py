"""Split conversations into bounded-size chunks, so no task holds more than one chunk of a conversation at a time.

Almost every conversation fits in a single chunk and is grouped in one shuffle. Longer conversations are sorted across
multiple tasks and split by cumulative size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tabloom.llm.corpus import alias_columns, valid_utf8_text
from tabloom.operators.lookup import Lookup
from tabloom.operators.ordering import running_totals
from tabloom.session import materialize

# Maximum turns and bytes of text per chunk. The last turn of a chunk may take it over the byte limit.
PIECE_TURNS = 1024
PIECE_BYTES = 4 << 20

PIECE_KEY = ["conv_id", "piece"]


def is_single_chunk() -> Column:
    """Return whether a chunk contains its entire conversation."""
    return (col("piece") == 0) & col("is_last")


def chunk_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Group rows (``conv_id``, ``turn``, ``role``, ``text``) into chunks (``conv_id``, ``piece``, ``is_last``, ``turns``).

    ``piece`` is the chunk's row offset within its conversation. Rows are ordered by turn, nulls first, with ties broken
    by role and text. Null roles and texts become empty strings, a null id is treated as a regular id, duplicate rows
    are kept, and other columns are dropped.
    """
    role = make_valid_utf8(coalesce(col("role").cast("string"), lit("")))
    rows = turns.select(
        "conv_id",
        col("turn").cast("long"),
        role.alias("role"),
        valid_utf8_text().alias("text"),
    )
    min_turn_size = lit(math.ceil(PIECE_BYTES / piece_turns))
    turn_size = greatest(
        octet_length("role").cast("long") + octet_length("text"), min_turn_size
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text"))).alias(
        "turns"
    )
    conversation_sizes = rows.groupBy("conv_id").agg(F.sum(turn_size).alias("load"))
    long_ids = Lookup.of(
        conversation_sizes.where(col("load") > PIECE_BYTES).select("conv_id")
    )
    short_rows = (
        long_ids.attach(rows, ["conv_id"], "left_anti") if long_ids.size else rows
    )
    short_chunks = (
        short_rows.groupBy("conv_id")
        .agg(sorted_turns)
        .selectExpr("conv_id", "0L AS piece", "true AS is_last", "turns")
    )
    if not long_ids.size:
        return short_chunks
    # Materialized row ids act as a tiebreaker, so even identical rows can be sorted into different partitions.
    helper_columns = {
        "load": turn_size,
        "rows": lit(1),
        "row_id": monotonically_increasing_id(),
    }
    long_rows = materialize(
        long_ids.attach(rows, ["conv_id"], "left_semi").withColumns(helper_columns)
    )
    long_chunks = (
        running_totals(
            long_rows, ["conv_id"], ["turn", "role", "text", "row_id"], ["load", "rows"]
        )
        .groupBy("conv_id", expr(f"(load_upto - load) DIV {PIECE_BYTES}"))
        .agg(
            expr("min(rows_upto) - 1 AS piece"),
            expr("bool_or(rows_upto = rows_total) AS is_last"),
            sorted_turns,
        )
    )
    return short_chunks.unionByName(
        materialize(long_chunks.select(*short_chunks.columns))
    )


def aggregate_by_conversation(
    chunks: DataFrame,
    sums: Mapping[str, Column],
    digests: Mapping[str, Column],
    concats: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Aggregate to one row per conversation: total ``sums``, concatenate ``concats`` and hash ``digests`` with SHA-256.

    Texts are processed in chunk order, and digests insert ``separator`` between non-empty texts. SHA-256 cannot be
    computed in parallel, so the chunks of a long conversation are streamed through it.
    """
    concats = concats or {}
    columns = [
        "conv_id",
        *alias_columns({name: column.cast("long") for name, column in sums.items()}),
        *alias_columns(concats),
    ]
    short_results = chunks.where(is_single_chunk()).select(
        *columns, *(sha2(text, 256).alias(name) for name, text in digests.items())
    )
    schema = short_results.schema.toNullable()
    additive_names = [*sums, *concats]
    digest_names = list(digests)
    arrow_schema = to_arrow_schema(schema)

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, group in groupby(
            (chunk for batch in batches for chunk in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            row, hashers, prefixes = (
                {"conv_id": conv_id},
                {name: hashlib.sha256() for name in digest_names},
                {},
            )
            for chunk in group:
                row |= {
                    name: row[name] + chunk[name] if name in row else chunk[name]
                    for name in additive_names
                }
                for name in filter(chunk.get, digest_names):
                    hashers[name].update(
                        (prefixes.get(name, "") + chunk[name]).encode()
                    )
                    prefixes[name] = separator
            row |= {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    long_chunks = chunks.where(~is_single_chunk()).select(
        *columns, *alias_columns(digests), "piece"
    )
    return short_results.unionByName(
        long_chunks.repartition("conv_id")
        .sortWithinPartitions(*PIECE_KEY)
        .mapInArrow(merge_chunks, schema)
    )
