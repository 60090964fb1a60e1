"""A blocked Bloom filter (Putze et al. 2007) built from DataFrame expressions, for prefiltering rows before a join."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    conv,
    explode,
    getbit,
    lit,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

# Each block is a 4 KB Spark bitmap. The filter is broadcast, so MAX_BLOCKS caps its size at 32 MB.
POSITION_BITS = 15
MAX_BLOCKS = 8192

BITS_PER_KEY = 16
MAX_HASHES = 3


def _block(key_hash: Column, num_blocks: int) -> Column:
    return shiftrightunsigned(key_hash, MAX_HASHES * POSITION_BITS).bitwiseAND(
        num_blocks - 1
    )


def _bit_positions(key_hash: Column, num_hashes: int) -> list[Column]:
    return [
        shiftright(key_hash, i * POSITION_BITS).bitwiseAND((1 << POSITION_BITS) - 1)
        for i in range(num_hashes)
    ]


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = substring(bitmap, shiftright(position, 3).cast("int") + 1, 1)
    return getbit(
        conv(F.hex(byte), 16, 10).cast("int"), position.bitwiseAND(7).cast("int")
    ).eqNullSafe(1)


def mark_bloom_matches(
    df: DataFrame, probe_cols: Sequence[Column], keys: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is true wherever ``probe_cols`` match a row of the materialized ``keys`` (null-safe).

    The false positive rate is about 0.5% for up to 16 million keys. Beyond that, the filter size is capped and the
    rate increases. If the filter would be saturated, it is not built and the column is always true.
    """
    num_keys = max(keys.count(), 1)
    num_blocks = min(
        1 << (num_keys * BITS_PER_KEY >> POSITION_BITS).bit_length(), MAX_BLOCKS
    )
    num_hashes = min(
        int(math.log(2) * (num_blocks << POSITION_BITS) / num_keys), MAX_HASHES
    )
    if not num_hashes:
        return df.withColumn(output_col, lit(True))
    key_hash = xxhash64(*keys.columns)
    probe_hash = xxhash64(
        *(
            col.cast(field.dataType)
            for col, field in zip(probe_cols, keys.schema, strict=True)
        )
    )
    block_col = f"{output_col}_block"
    bits = keys.select(
        _block(key_hash, num_blocks),
        explode(array(*_bit_positions(key_hash, num_hashes))),
    ).toDF(block_col, "position")
    bitmaps = bits.groupBy(block_col).agg(
        bitmap_construct_agg("position").alias(output_col)
    )
    might_contain = reduce(
        and_,
        (
            _is_bit_set(F.col(output_col), pos)
            for pos in _bit_positions(probe_hash, num_hashes)
        ),
    )
    probed = df.join(
        broadcast(bitmaps), _block(probe_hash, num_blocks) == F.col(block_col), "left"
    )
    return probed.withColumn(output_col, might_contain).drop(block_col)
