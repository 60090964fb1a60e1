"""Chosen Path recursion (Christiani, Pagh and Sivertsen 2018) for grouping similar sets into candidate buckets.

Each set is represented by its MinHash signature. A bucket samples ``1 / threshold`` signature positions on average and
partitions its sets by the tokens at those positions, so a pair at the similarity threshold collides in one child bucket
in expectation. Repetitions with different seeds are independent.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list, count, lit, struct

from tabloom.llm.corpus import map_batches, store
from tabloom.llm.words import RaggedArray, expand_counts, minhash_signatures, mix64

SIGNATURE_LENGTH = 128
SMALL_BUCKET_SIZE = 512

# Recursion levels between shuffles, and the depth assumed when choosing the initial number of repetitions.
LEVELS_PER_STRIDE = 3
EXPECTED_DEPTH = 12

# A bucket is not worth splitting once its average similarity reaches this fraction of the threshold.
DENSE_BUCKET_RATIO = 0.9


def encode_signatures(sets: RaggedArray) -> list[bytes]:
    return [
        row.tobytes()
        for row in minhash_signatures(sets, SIGNATURE_LENGTH).astype("<u2")
    ]


def decode_signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(
        -1, SIGNATURE_LENGTH
    )


def required_repetitions(threshold: float, depth: int, recall: float) -> int:
    """Return the repetitions needed for a pair at the threshold to collide at ``depth`` with probability ``recall``."""
    min_children, extra_child_prob = divmod(1 / threshold, 1)
    survival_prob = 1.0
    for _ in range(depth):
        miss_prob = 1 - threshold * survival_prob
        survival_prob = 1 - miss_prob**min_children * (
            1 - extra_child_prob + extra_child_prob * miss_prob
        )
    return (
        1
        if survival_prob == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-survival_prob))
    )


def _split_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Split each set's ``buckets`` for ``LEVELS_PER_STRIDE`` levels. Sampling depends only on the bucket's path."""

    def expand_paths(batch: pa.RecordBatch) -> list:
        signatures = decode_signatures(batch["tokens"])
        row_indices = pc.list_parent_indices(batch["buckets"]).to_numpy()
        initial_paths, sizes = batch["buckets"].flatten().flatten()
        paths = mix64(initial_paths.to_numpy())
        source_indices = np.arange(len(row_indices))
        for _ in range(LEVELS_PER_STRIDE):
            parents, branches = expand_counts(
                (1 / threshold + (paths >> 11) / 2.0**53).astype(np.int64)
            )
            samples = mix64(paths[parents] + branches.view(np.uint64))
            source_indices = source_indices[parents]
            paths = mix64(
                samples
                ^ signatures[row_indices[source_indices], samples % SIGNATURE_LENGTH]
            )
        return [
            batch["node"].take(row_indices[source_indices]),
            paths.view(np.int64),
            sizes.take(source_indices),
        ]

    return map_batches(
        sets.select("node", "tokens", "buckets"),
        expand_paths,
        "node long, path long, parent_size long",
    )


def _run_repetitions(
    sets: DataFrame, seeds: range, threshold: float
) -> list[DataFrame]:
    """Run one repetition per seed in parallel and return the leaf buckets of each stride."""
    roots = array(
        *(struct(lit(seed).cast("long"), lit(None).cast("long")) for seed in seeds)
    )
    frontier = sets.withColumn("buckets", roots)
    leaves = []
    while True:
        members = _split_buckets(frontier, threshold)
        sizes = members.groupBy("path").agg(count("*").alias("size")).where("size > 1")
        is_dense = coalesce(
            col("size")
            >= col("parent_size")
            * (DENSE_BUCKET_RATIO * threshold) ** LEVELS_PER_STRIDE,
            lit(False),
        )
        is_leaf = ((col("size") <= SMALL_BUCKET_SIZE) | is_dense).alias("final")
        # Materializing the sizes forces a new shuffle for the join, which lets AQE split skewed buckets.
        collisions = store(
            members.join(store(sizes), "path").select("node", "path", "size", is_leaf)
        )
        leaves.append(collisions.where("final").drop("final"))
        if (oversized := collisions.where("NOT final")).isEmpty():
            return leaves
        buckets = oversized.groupBy("node").agg(
            collect_list(struct("path", "size")).alias("buckets")
        )
        frontier = sets.join(buckets, "node")


def find_candidate_buckets(
    sets: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Assign materialized sets (``node``, ``tokens``) to buckets of two or more, as ``node``, ``path`` and ``size``.

    A bucket is split until it is small, or retains such a large fraction of its parent that its sets must be similar.
    Repetitions are added until a pair at the threshold shares a bucket with probability ``recall``, even at the
    maximum observed depth.
    """
    leaves, completed, depth = [], 0, EXPECTED_DEPTH
    while completed < (required := required_repetitions(threshold, depth, recall)):
        stride_leaves = _run_repetitions(sets, range(completed, required), threshold)
        leaves += stride_leaves
        completed = required
        depth = max(depth, LEVELS_PER_STRIDE * len(stride_leaves))
    return reduce(DataFrame.union, leaves)
