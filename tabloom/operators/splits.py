"""Exact-size samples, holdout splits and cross-validation folds.

Randomness comes from a seeded hash of each row's key, so results do not depend on row order, partitioning or retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, to_json, when, xxhash64

from tabloom.operators.ordering import add_row_numbers

SEED = 42

# Iterative estimators run best with few partitions on small inputs and bounded partition sizes on large ones.
SMALL_INPUT_PARTITIONS = 8
MIN_PARTITION_ROWS = 12_000
MAX_PARTITION_ROWS = 500_000


def draw(keys: Sequence[str | Column], salt: str, seed: int = SEED) -> Column:
    """Return a uniform 64-bit hash of the keys. Different salts or seeds give independent hashes."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def _exact_sample_predicate(
    rows: DataFrame, key_hash: Column, sample_size_fn: Callable[[int], int]
) -> Column:
    """Return a predicate that selects the ``sample_size_fn(row_count)`` rows with the smallest ``key_hash``.

    Radix selection finds the threshold twelve bits at a time, collecting at most 4,096 counts per step.
    The input rows are never sorted or shuffled.
    """
    candidates_df, remaining = rows, None
    for shift in (52, 40, 28, 16, 4, 0):
        hash_prefix = shiftright(key_hash, shift)
        counts = sorted(candidates_df.groupBy(hash_prefix).count().collect())
        if remaining is None:
            remaining = sample_size_fn(sum(count for _, count in counts))
            if remaining == 0:
                return lit(False)
        for prefix, count in counts:
            if count >= remaining:
                break
            remaining -= count
        if count == remaining:
            break
        candidates_df = rows.where(hash_prefix == prefix)
    return key_hash <= ((prefix + 1) << shift) - 1


def _to_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    return Fraction(str(fraction))


def sample_exact(
    rows: DataFrame, keys: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample ``fraction`` of the rows, rounded to the nearest count, without replacement. Keys must be unique."""
    exact_fraction = _to_fraction(fraction)
    return rows.where(
        _exact_sample_predicate(
            rows,
            draw(keys, "sample", seed),
            lambda count: round(exact_fraction * count),
        )
    )


def holdout_split(
    rows: DataFrame, keys: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'val' for a random ``fraction`` of the rows, rounded up, and 'train' for the rest."""
    return rows.withColumn("split", _holdout_label(rows, keys, fraction, seed))


def holdout_by_origin(
    rows: DataFrame, keys: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Apply ``holdout_split`` to rows whose origin is 'train'. Other rows use their origin as ``split``."""
    is_train = col("origin") == "train"
    split = _holdout_label(rows.where(is_train), keys, fraction, seed)
    return rows.withColumn("split", when(is_train, split).otherwise(col("origin")))


def _holdout_label(
    rows: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> Column:
    exact_fraction = _to_fraction(fraction)
    is_holdout = _exact_sample_predicate(
        rows,
        draw(keys, "holdout", seed),
        lambda count: math.ceil(exact_fraction * count),
    )
    return when(is_holdout, "val").otherwise("train")


def stratified_folds(
    rows: DataFrame,
    keys: Sequence[str],
    strata: Sequence[str],
    folds: int = 5,
    seed: int = SEED,
    output_col: str = "fold",
) -> DataFrame:
    """Assign rows to random folds whose sizes differ by at most one, both within each stratum and overall.

    Assignment is round-robin and continues across shuffled strata, so even single-row strata spread over the folds.
    """
    hash_cols = {
        "_stratum": draw(strata, "strata", seed),
        "_draw": draw(keys, "folds", seed),
    }
    numbered_df = add_row_numbers(
        rows.withColumns(hash_cols), ["_stratum", *strata, "_draw", *keys], output_col
    ).drop(*hash_cols)
    return numbered_df.withColumn(
        output_col, ((col(output_col) - 1) % folds).cast("int")
    )


def deduplicate_with_weights(
    rows: DataFrame, key_col: str, weight_col: str, copies: int = 1
) -> DataFrame:
    """Deduplicate rows, adding a stable content hash as ``key_col`` and count times ``copies`` as ``weight_col``."""
    content_cols = [name for name in rows.columns if name != key_col]
    weighted_df = rows.groupBy(*content_cols).agg(
        (F.count("*") * copies).alias(weight_col)
    )
    return weighted_df.withColumn(key_col, xxhash64(to_json(struct(*content_cols))))


@contextmanager
def repeatable_layout(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], size: int
) -> Iterator[DataFrame]:
    """Cache ``columns``, partitioned and sorted deterministically by key hash. ``size`` is the input row count.

    MLlib samples by row position, so a seed only reproduces a model if partitioning and row order are fixed.
    """
    num_partitions = max(
        2,
        min(SMALL_INPUT_PARTITIONS, size // MIN_PARTITION_ROWS),
        math.ceil(size / MAX_PARTITION_ROWS),
    )
    hashed_df = rows.select(draw(keys, "layout").alias("_draw"), *columns)
    cached_df = (
        hashed_df.repartition(num_partitions, "_draw")
        .sortWithinPartitions("_draw")
        .drop("_draw")
        .persist()
    )
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()
