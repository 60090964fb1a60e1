"""Exact deduplication using a cuckoo filter index, with digest matches verified against the full text.

Texts are duplicates only if they are identical, and null is treated as the empty string. The index stores only
digests, and full texts are compared only when their digest occurs more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
)

from tabloom.llm.corpus import (
    join_annotations,
    join_materialized,
    alias_columns,
    temp_column_name,
    text_digest,
    text_or_empty,
)
from tabloom.llm.cuckoo import DigestIndex
from tabloom.operators.lookup import Lookup
from tabloom.session import materialize


def digests(docs: DataFrame) -> DataFrame:
    """Return one ``digest`` row per document, the input format of ``DigestIndex``."""
    return docs.select(text_digest().alias("digest"))


def _split_unique_and_duplicates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the documents into those with a unique digest and those whose digest occurs more than once."""
    digests_df = materialize(digests(docs))
    index = DigestIndex.empty(docs.sparkSession, digests_df.count()).insert(digests_df)
    count_col = temp_column_name("hit")
    duplicate_digests = (
        index.live().where("copies > 1").withColumnRenamed("copies", count_col)
    )
    joined_df = join_annotations(docs, duplicate_digests, {"digest": text_digest()})
    return joined_df.where(isnull(count_col)).drop(count_col), joined_df.where(
        isnotnull(count_col)
    ).drop(count_col)


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Add ``keep_id`` (the largest id among rows with the same text), ``group_size`` and a ``kept`` flag.

    Null ids rank lowest. Rows with the same id and text each count toward ``group_size`` and get the same values.
    Texts are compared in full regardless of length. Empty input gives empty output, and the added columns overwrite
    existing columns of the same name.
    """
    _, duplicates_df = _split_unique_and_duplicates(docs.select("doc_id", "text"))
    digest_key = {"digest": text_digest()}
    content_key = {"content": text_or_empty()}
    groups_df = duplicates_df.groupBy(*alias_columns(digest_key | content_key)).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    groups_lookup = Lookup.of(groups_df.drop("content"))
    # If there are no hash collisions, the digest is a sufficient join key and texts need not be compared again.
    if groups_lookup.table.groupBy("digest").count().where("count > 1").isEmpty():
        joined_df = join_materialized(docs, groups_lookup, digest_key, "left")
    else:
        joined_df = join_annotations(docs, groups_df.drop("digest"), content_key)
    marked_df = joined_df.withColumns(
        {
            "keep_id": coalesce("keep_id", "doc_id"),
            "group_size": coalesce("group_size", lit(1)),
        }
    )
    return marked_df.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping exactly one unchanged row with the largest id. Null ids rank lowest."""
    unique_df, duplicates_df = _split_unique_and_duplicates(docs)
    content_col = temp_column_name("content")
    deduplicated_df = duplicates_df.groupBy(text_or_empty().alias(content_col)).agg(
        max_by(struct("*"), struct("doc_id")).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def drop_indexed_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Drop the documents in a new batch whose text digest is already in ``index``."""
    return join_annotations(
        docs,
        index.find(digests(docs)).select("digest"),
        {"digest": text_digest()},
        "left_anti",
    )
