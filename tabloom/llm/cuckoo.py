"""A sharded index of text digests, stored as a DataFrame of small cuckoo filters (Fan et al. 2014) and their keys."""

from __future__ import annotations

from array import array
from collections.abc import Collection
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from tabloom.llm.corpus import map_batches
from tabloom.session import materialize, create_local_dataframe

SHARD_SCHEMA = "shard long, filter binary, digests array<binary>, copies array<long>"
KEYS_PER_SHARD = 2048

BUCKET_SLOTS = 4
INITIAL_BUCKETS = 512
MAX_KICKS = 200


class CuckooFilter:
    """A cuckoo filter that stores a 16-bit fingerprint of each digest in one of two candidate buckets.

    Lookups have no false negatives and a false positive rate of about 1 in 8,000.
    """

    def __init__(self, table: bytes):
        self._slots = array("H", table)
        self.buckets = len(self._slots) // BUCKET_SLOTS

    @classmethod
    def holding(cls, digests: Collection[bytes], buckets: int) -> CuckooFilter:
        """Build a filter from ``digests``, doubling ``buckets`` (a power of two) until they all fit."""
        while not all(
            map((cuckoo_filter := cls(bytes(2 * BUCKET_SLOTS * buckets))).add, digests)
        ):
            buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        return self._find(*self._locate(digest)) is not None

    def add(self, digest: bytes) -> bool:
        """Insert a digest. Return False on overflow, when a fingerprint is lost and the filter must be rebuilt."""
        fingerprint, bucket, alt_bucket = self._locate(digest)
        for kick in range(MAX_KICKS):
            if (free_slot := self._find(0, bucket, alt_bucket)) is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim_slot = (
                alt_bucket * BUCKET_SLOTS + (fingerprint + kick) % BUCKET_SLOTS
            )
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
            bucket = alt_bucket
            alt_bucket = self._partner(alt_bucket, fingerprint)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a digest, which must have been added previously."""
        self._slots[self._find(*self._locate(digest))] = 0

    def _partner(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x9E3779B97F4A7C15 >> 32)) % self.buckets

    def _locate(self, digest: bytes) -> tuple[int, int, int]:
        fingerprint = int.from_bytes(digest[:2]) or 1
        bucket = int.from_bytes(digest[2:10]) % self.buckets
        return fingerprint, bucket, self._partner(bucket, fingerprint)

    def _find(self, fingerprint: int, *buckets: int) -> int | None:
        for bucket in buckets:
            start = bucket * BUCKET_SLOTS
            if fingerprint in self._slots[start : start + BUCKET_SLOTS]:
                return self._slots.index(fingerprint, start)
        return None


def _apply_changes(shard_table: pa.Table, changes: pa.Table) -> dict:
    """Apply count deltas to one shard and return its new state. Stored keys are only checked on a filter hit."""
    counts = {}
    cuckoo_filter = CuckooFilter.holding((), INITIAL_BUCKETS)
    for shard in shard_table.to_pylist():
        counts = dict(zip(shard["digests"], shard["copies"]))
        cuckoo_filter = CuckooFilter(shard["filter"])
    for digest, delta in zip(
        changes["digest"].to_pylist(), changes["change"].to_pylist()
    ):
        if digest in cuckoo_filter and digest in counts:
            counts[digest] += delta
            if counts[digest] <= 0:
                del counts[digest]
                cuckoo_filter.remove(digest)
        elif delta > 0:
            counts[digest] = delta
            if not cuckoo_filter.add(digest):
                cuckoo_filter = CuckooFilter.holding(counts, 2 * cuckoo_filter.buckets)
    return {
        "filter": bytes(cuckoo_filter),
        "digests": list(counts),
        "copies": list(counts.values()),
    }


@dataclass(frozen=True)
class DigestIndex:
    """An index of document counts by digest. Methods take a DataFrame with one ``digest`` row per document.

    ``shards`` is a regular DataFrame. To restore the index later, save it and reload it with the same ``shard_count``.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_keys: int) -> DigestIndex:
        """Create an empty index sized for ``expected_keys``. Its filters grow if more keys are inserted."""
        return cls(
            create_local_dataframe(spark, [], SHARD_SCHEMA),
            expected_keys // KEYS_PER_SHARD + 1,
        )

    def insert(self, digests: DataFrame) -> DigestIndex:
        """Return a new index with each digest's count incremented once per input row."""
        return self._changed(digests, 1)

    def delete(self, digests: DataFrame) -> DigestIndex:
        """Return a new index with each digest's count decremented once per input row.

        A digest is removed when its count reaches zero. Unknown digests are ignored.
        """
        return self._changed(digests, -1)

    def live(self) -> DataFrame:
        """Return the indexed digests and their counts as ``digest`` and ``copies`` columns."""
        return self.shards.select(inline(arrays_zip("digests", "copies"))).toDF(
            "digest", "copies"
        )

    def find(self, digests: DataFrame) -> DataFrame:
        """Return the rows of ``live`` that match ``digests``. Only filter hits are joined with the stored keys."""

        def probe_shard(shard_table: pa.Table, queries: pa.Table) -> pa.Table:
            filters = [
                CuckooFilter(table) for table in shard_table["filter"].to_pylist()
            ]
            hits = {
                digest
                for cuckoo_filter in filters
                for digest in queries["digest"].to_pylist()
                if digest in cuckoo_filter
            }
            return pa.table({"digest": pa.array(hits, pa.binary())})

        filters_by_shard = self.shards.select("shard", "filter").groupBy("shard")
        hits_df = filters_by_shard.cogroup(
            self._routed(digests, 1).groupBy("shard")
        ).applyInArrow(probe_shard, "digest binary")
        return self.live().join(hits_df, "digest", "left_semi")

    def _shard(self) -> Column:
        return pmod(xxhash64("digest"), lit(self.shard_count))

    def _routed(self, digests: DataFrame, sign: int) -> DataFrame:
        """Assign digests to shards, pre-aggregating each batch so heavily duplicated texts do not cause skew."""

        def count_digests(batch: pa.RecordBatch) -> list[pa.Array]:
            values, counts = pc.value_counts(batch["digest"].drop_null()).flatten()
            return [values, pc.multiply(counts, sign)]

        changes_df = map_batches(
            digests.select("digest"), count_digests, "digest binary, change long"
        )
        return changes_df.withColumn("shard", self._shard())

    def _changed(self, digests: DataFrame, sign: int) -> DigestIndex:
        schema = to_arrow_schema(self.shards.schema)

        def update_shard(
            key: tuple, shard_table: pa.Table, changes: pa.Table
        ) -> pa.Table:
            return pa.Table.from_pylist(
                [{"shard": key[0].as_py(), **_apply_changes(shard_table, changes)}],
                schema,
            )

        cogrouped = self.shards.groupBy("shard").cogroup(
            self._routed(digests, sign).groupBy("shard")
        )
        return replace(
            self, shards=materialize(cogrouped.applyInArrow(update_shard, SHARD_SCHEMA))
        )
