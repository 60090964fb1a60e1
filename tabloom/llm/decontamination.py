"""Detect benchmark contamination with size-partitioned MinHash containment search (Zhu et al. 2016).

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document that contains it.
Items are therefore partitioned by size, and each partition searches overlapping windows twice as long as its items.
With both sizes bounded, the containment threshold converts to a Jaccard threshold, which determines the number of
hash functions for the partition. Candidates are verified against all shingles of the full document.

Shingles shared by many items, such as a question stem, would make every document that contains them a candidate
for all of those items. They are excluded from the sketches, and the Jaccard threshold is lowered to compensate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    octet_length,
)

from tabloom.llm.corpus import (
    briefly_broadcast,
    document_key,
    join_annotations,
    map_batches,
    alias_columns,
    valid_utf8_text,
)
from tabloom.llm.words import (
    HashIndex,
    RaggedArray,
    TokenizedTexts,
    expand_counts,
    minhash_signatures,
    mix64,
    permutation_multipliers,
    tokenize_normalized,
    shingles,
)
from tabloom.operators.ordering import running_totals
from tabloom.session import materialize

# Maximum bytes of item text per broadcast index. Larger benchmarks need one pass over the documents per shard.
SHARD_BYTES = 8 << 20

# A shingle is common if it occurs in more than COMMON_ITEMS items. Common shingles are dropped from an item's
# sketch, up to COMMON_SHARE of the number of shingles required for a match.
COMMON_ITEMS = 8
COMMON_SHARE = 0.75

# Approximate number of shingles per candidate verification batch.
VERIFIED_SHINGLES = 1 << 20

LEAKS = "doc_id long, text_hash int, item_id long, containment double"


def _band_keys(minhashes: np.ndarray) -> np.ndarray:
    """Flatten a MinHash matrix (one row per hash function) into LSH keys tagged with the hash function index."""
    return (
        minhashes + (np.arange(len(minhashes), dtype=np.uint64) << 32)[:, None]
    ).ravel()


def _drop_common_shingles(shingle_sets: RaggedArray, threshold: float) -> RaggedArray:
    """Drop common shingles from each set, most frequent first, up to the ``COMMON_SHARE`` limit."""
    _, inverse, counts = np.unique(
        shingle_sets.values, return_inverse=True, return_counts=True
    )
    set_indices, ranks = expand_counts(shingle_sets.sizes())
    order = np.lexsort((-counts[inverse], set_indices))
    drop_mask = (counts[inverse[order]] > COMMON_ITEMS) & (
        ranks + 1 <= COMMON_SHARE * threshold * shingle_sets.sizes()[set_indices]
    )
    return RaggedArray.of_sizes(
        shingle_sets.values[order[~drop_mask]],
        np.bincount(set_indices[~drop_mask], minlength=len(shingle_sets)),
    )


class _SizePartition:
    """A MinHash index of the items with more than ``span / 2`` and at most ``span`` shingles."""

    def __init__(
        self,
        item_indices: np.ndarray,
        shingle_sets: RaggedArray,
        max_missing: np.ndarray,
        span: int,
        recall: float,
    ):
        """Index ``shingle_sets``. ``max_missing`` is the number of each item's shingles that a match may omit."""
        min_overlap = shingle_sets.sizes() - max_missing
        self._members = item_indices
        self._span = span
        self._needed = math.floor(min_overlap.min())
        self._hashes = math.ceil(
            math.log1p(-recall)
            / math.log1p(-(min_overlap / (2 * span + max_missing)).min())
        )
        self._postings = HashIndex(
            _band_keys(minhash_signatures(shingle_sets, self._hashes).T)
        )

    def candidates(self, doc_shingles: RaggedArray) -> np.ndarray:
        """Return the (document index, item index) pairs that share a MinHash value in at least one window."""
        sizes = doc_shingles.sizes()
        doc_indices, steps = expand_counts(
            np.where(sizes >= self._needed, -(-sizes // self._span), 0)
        )
        # One column per half window. Each document's final half window is padded with its last shingle.
        positions = (
            doc_shingles.bounds[doc_indices]
            + steps * self._span
            + np.arange(self._span)[:, None]
        )
        half_windows = doc_shingles.values.astype(np.uint32)[
            np.minimum(positions, doc_shingles.bounds[doc_indices + 1] - 1)
        ]
        minhashes = np.stack(
            [
                (half_windows * multiplier).min(axis=0)
                for multiplier in permutation_multipliers(self._hashes)
            ]
        )
        np.minimum(
            minhashes[:, :-1],
            minhashes[:, 1:],
            out=minhashes[:, :-1],
            where=steps[1:] > 0,
        )
        query_indices, posting_indices = self._postings.find(_band_keys(minhashes))
        return np.column_stack(
            [
                doc_indices[query_indices % len(doc_indices)],
                self._members[posting_indices % len(self._members)],
            ]
        )


class _ShingleWidthIndex:
    """A size-partitioned index of items with the same shingle width, plus their shingle sets for verification."""

    def __init__(self, items: pa.Table, width: int, threshold: float, recall: float):
        self._ids = items["item_id"].combine_chunks()
        self._width = width
        item_shingles = shingles(
            tokenize_normalized(items["text"].combine_chunks()), width
        )
        self._sets = item_shingles.distinct()
        pruned_sets = _drop_common_shingles(self._sets, threshold)
        max_missing = (1 - threshold) * self._sets.sizes()
        spans = np.array(
            [1 << (size - 1).bit_length() for size in item_shingles.sizes().tolist()]
        )
        self._partitions = []
        for span in np.unique(spans).tolist():
            item_indices = np.flatnonzero(spans == span)
            self._partitions.append(
                _SizePartition(
                    item_indices,
                    pruned_sets.take(item_indices),
                    max_missing[item_indices],
                    span,
                    recall,
                )
            )

    def verified(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the row index, item id and exact containment of each candidate pair."""
        doc_shingles = shingles(words, self._width)
        rows, item_indices = np.unique(
            np.concatenate(
                [partition.candidates(doc_shingles) for partition in self._partitions]
            ),
            axis=0,
        ).T
        candidate_rows, inverse = np.unique(rows, return_inverse=True)
        candidate_shingles = doc_shingles.take(candidate_rows)
        sizes = self._sets.sizes()[item_indices]
        doc_keys = np.sort(
            candidate_shingles.values ^ mix64(candidate_shingles.owners())
        )
        containment = np.zeros(len(rows))
        for batch in np.split(
            np.arange(len(rows)),
            np.flatnonzero(np.diff(sizes.cumsum() // VERIFIED_SHINGLES)) + 1,
        ):
            item_shingles = self._sets.take(item_indices[batch])
            item_keys = (
                item_shingles.values ^ mix64(inverse[batch])[item_shingles.owners()]
            )
            is_match = (
                doc_keys.take(np.searchsorted(doc_keys, item_keys), mode="clip")
                == item_keys
            )
            containment[batch] = (
                np.bincount(item_shingles.owners(), is_match, len(batch)) / sizes[batch]
            )
        return rows, self._ids.take(item_indices), containment


class ContainmentIndex:
    """A containment search index of benchmark items. An item shorter than ``width`` words is a single shingle."""

    def __init__(self, items: pa.Table, width: int, threshold: float, recall: float):
        widths = np.diff(
            tokenize_normalized(items["text"].combine_chunks()).bounds
        ).clip(max=width)
        distinct_widths = np.unique(widths[widths > 0]).tolist()
        self._parts = [
            _ShingleWidthIndex(
                items.filter(widths == item_width), item_width, threshold, recall
            )
            for item_width in distinct_widths
        ]
        self._threshold = threshold

    def verified(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the row index, item id and exact containment of each candidate pair in ``texts``."""
        words = tokenize_normalized(texts)
        empty_result = (np.zeros(0, np.int64), pa.array([], pa.int64()), np.zeros(0))
        rows, item_ids, containment = zip(
            empty_result, *(part.verified(words) for part in self._parts)
        )
        return (
            np.concatenate(rows),
            pa.concat_arrays(item_ids),
            np.concatenate(containment),
        )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the candidates from ``verified`` that meet the containment threshold."""
        rows, item_ids, containment = self.verified(texts)
        is_leak = containment >= self._threshold
        return rows[is_leak], item_ids.filter(is_leak), containment[is_leak]


def _shard_benchmark(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield the distinct items in shards of up to ``SHARD_BYTES``, plus the one item that crosses the limit."""
    distinct_df = benchmark.select(
        col("item_id").cast("long"), valid_utf8_text().alias("text")
    ).distinct()
    items = materialize(
        distinct_df.withColumn("bytes", octet_length("text").cast("long") + 8)
    )
    total_bytes = items.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= SHARD_BYTES:
        yield items.toArrow()
        return
    cumulative_df = materialize(
        running_totals(items, [], ["item_id", "text"], ["bytes"])
    )
    for start in range(0, total_bytes, SHARD_BYTES):
        yield cumulative_df.where(
            expr("bytes_upto - bytes").between(start, start + SHARD_BYTES - 1)
        ).toArrow()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) with containment of at least ``threshold``.

    Containment is the fraction of the item's shingles found in the document. Shingles are ``width`` words long and
    ignore case and punctuation. A contiguous occurrence is detected with probability at least ``recall``, regardless
    of document length; an item scattered across the document may be missed. An item shorter than a shingle matches
    wherever its words appear consecutively. Null and empty texts never match, and the result is empty if either input
    is. Other columns are not read, and document text is never shuffled. Large benchmarks are searched one shard at a
    time, so no node holds more than one shard.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    texts_df = docs.select(
        *alias_columns(document_key()), valid_utf8_text().alias("text")
    )

    def search_shard(items: pa.Table) -> DataFrame:
        with briefly_broadcast(
            docs.sparkSession, ContainmentIndex(items, width, threshold, recall)
        ) as load_index:

            def search_batch(batch: pa.RecordBatch) -> list:
                rows, item_ids, containment = load_index().search(batch["text"])
                return [
                    batch["doc_id"].take(rows),
                    batch["text_hash"].take(rows),
                    item_ids,
                    containment,
                ]

            return materialize(map_batches(texts_df, search_batch, LEAKS))

    return reduce(DataFrame.union, map(search_shard, _shard_benchmark(benchmark)))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, **search) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted ``item_ids`` from ``find_leaks``, and their maximum ``containment``.

    Clean documents get an empty ``item_ids`` and a containment of 0. An item with a null id counts as a match but is
    omitted from ``item_ids``. Each row is evaluated on its own text, even when ids are null or duplicated.
    """
    leaks_by_doc = find_leaks(docs, benchmark, **search).groupBy(*document_key())
    summary_df = leaks_by_doc.agg(
        expr("sort_array(collect_set(item_id)) AS item_ids"),
        F.max("containment").alias("containment"),
    )
    return join_annotations(docs, summary_df, document_key()).withColumns(
        {
            "contaminated": isnotnull("containment"),
            "item_ids": coalesce("item_ids", array()),
            "containment": coalesce("containment", lit(0.0)),
        }
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **search) -> DataFrame:
    """Drop the documents matched by ``find_leaks`` and return the rest unchanged."""
    contaminated_keys = (
        find_leaks(docs, benchmark, **search).select(*document_key()).distinct()
    )
    return join_annotations(docs, contaminated_keys, document_key(), "left_anti")
