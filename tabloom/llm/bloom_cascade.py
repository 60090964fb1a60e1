"""Bloom filter cascade (Larisch et al. 2017) for exact membership tests over a known universe of keys.

Level 0 encodes the member keys. Level 1 encodes the false positives of level 0 within the universe, level 2 the members
that are false positives of level 1, and so on until none remain. A key is a member if the first level that rejects it
is odd.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, bit_or, lit, struct, xxhash64

from tabloom.llm.corpus import broadcast, map_batches
from tabloom.llm.words import mix64
from tabloom.session import materialize

# Number of hash functions per level. Each level has a false positive rate of 2 ** -HASHES.
HASHES = 12

# Size limit, because the cascade is broadcast. Enough for about 100 million member keys.
MAX_BYTES = 256 << 20

KEYS = "high long, low long"


def hash_key(*columns: Column) -> Column:
    """Hash non-null values into a 128-bit key."""
    return struct(
        xxhash64(lit(1), *columns).alias("high"),
        xxhash64(lit(2), *columns).alias("low"),
    )


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, hash_index: int, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask for one hash function of a level."""
    hashes = mix64(
        mix64(high.view(np.uint64) + (level * HASHES + hash_index))
        ^ low.view(np.uint64)
    )
    return ((hashes >> 6) % words).view(np.int64), (np.uint64(1) << (hashes & 63)).view(
        np.int64
    )


@dataclass(frozen=True)
class _BloomLevel:
    number: int
    words: np.ndarray

    @classmethod
    def holding(cls, keys: DataFrame, number: int, size: int) -> _BloomLevel:
        """Build a level from ``keys``. Bits are merged on the executors, so at most ``size`` words are collected."""

        def compute_bits(batch: pa.RecordBatch) -> list[np.ndarray]:
            high, low = (column.to_numpy() for column in batch.columns)
            return list(
                map(
                    np.concatenate,
                    zip(
                        *(
                            _bit_positions(high, low, number, i, size)
                            for i in range(HASHES)
                        )
                    ),
                )
            )

        merged = (
            map_batches(keys, compute_bits, "word long, bit long")
            .groupBy("word")
            .agg(bit_or("bit"))
            .toArrow()
        )
        words = np.zeros(size, np.int64)
        words[merged.column(0).to_numpy()] = merged.column(1).to_numpy()
        return cls(number, words)

    def passing(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that pass this level's filter."""
        candidates = np.arange(len(high))
        for hash_index in range(HASHES):
            word_indices, masks = _bit_positions(
                high[candidates],
                low[candidates],
                self.number,
                hash_index,
                len(self.words),
            )
            candidates = candidates[self.words[word_indices] & masks != 0]
        return candidates

    def sieve(self, keys: DataFrame) -> DataFrame:
        get_level = broadcast(keys.sparkSession, self)

        def filter_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            return batch.take(
                get_level().passing(*(column.to_numpy() for column in batch.columns))
            ).columns

        return map_batches(keys, filter_batch, KEYS)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[_BloomLevel, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade for ``members`` within ``universe``. Both have a ``key`` column that may contain duplicates.

        The universe is scanned once, and only the few keys that pass level 0 are shuffled.
        """
        included = materialize(members.select("key.*").distinct())
        excluded = universe.select("key.*")
        levels, total_bytes = [], 0
        while count := included.count():
            num_words = math.ceil(count * HASHES / math.log(2) / 64)
            if (total_bytes := total_bytes + 8 * num_words) > MAX_BYTES:
                raise ValueError(
                    f"the cascade needs more than {MAX_BYTES:,} bytes; split the list"
                )
            levels.append(_BloomLevel.holding(included, len(levels), num_words))
            false_positives = levels[-1].sieve(excluded)
            if len(levels) == 1:
                false_positives = false_positives.distinct().subtract(included)
            included, excluded = materialize(false_positives), included
        return cls(tuple(levels))

    def contains(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Test each key for membership. Keys outside the universe may occasionally be false positives."""
        is_member = np.zeros(len(high), bool)
        candidates = np.arange(len(high))
        for level in self.levels:
            candidates = candidates[level.passing(high[candidates], low[candidates])]
            is_member[candidates] = level.number % 2 == 0
        return is_member

    def contains_each(self, spark: SparkSession, keys: Column) -> Column:
        """Apply ``contains`` element-wise to a column of key arrays."""
        get_cascade = broadcast(spark, self)

        def probe(key_arrays: pa.Array) -> pa.Array:
            is_member = get_cascade().contains(
                *(field.to_numpy() for field in key_arrays.flatten().flatten())
            )
            end_offsets = np.cumsum(pc.list_value_length(key_arrays).to_numpy())
            return pa.ListArray.from_arrays(np.append(0, end_offsets), is_member)

        # Mark the UDF nondeterministic so Spark does not inline it into the lambdas that feed another probe.
        # Spark cannot evaluate a Python UDF inside a lambda function.
        return arrow_udf(probe, "array<boolean>").asNondeterministic()(keys)
