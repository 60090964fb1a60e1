"""Training rows cached as dense blocks, for iterative learners that MLlib does not provide.

Rows are randomly assigned to partitions of bounded size, which a task reads one small block at a time. Each pass
applies a NumPy function to every block and sums the small arrays it returns with a tree aggregation. The partitioning
depends only on the keys and the row count, never on the number of available cores.

A learner may make thousands of short passes, so the blocks are cached as an RDD to avoid query planning overhead.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod

from tabloom.features.base import FEATURES, fit_id_column
from tabloom.functions.sparse import (
    to_feature_matrix,
    to_arrow_features,
    is_vector_column,
)
from tabloom.functions.text import recode
from tabloom.operators.splits import SMALL_INPUT_PARTITIONS, draw
from tabloom.session import materialize

# A block holds rows of one `fit` in one partition (`part`): the feature matrix `x` and one array per extra column.
Block = SimpleNamespace
Sums = dict[Hashable, np.ndarray]

MIN_BLOCK_ROWS = 2000
MAX_BLOCK_CELLS = 1_000_000
MAX_PARTITION_CELLS = 16_000_000
MAX_UNSPLIT_CELLS = 4_000_000
MERGE_FAN_IN = 32
MERGE_BYTES = 64 << 20
PASSES_PER_CHECKPOINT = 8
MAX_UNFROZEN_OBJECTS = 20_000

SCHEMA = "part int, block binary, sums binary"

# The blocks are already serialized. A serialized storage level would add decompression to every pass.
STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


def label_and_weight(label: str, weight: str | None) -> dict[str, Column]:
    """Return the block columns ``y`` (label) and ``w`` (weight, 1 by default)."""
    return {
        "y": col(label).cast("double"),
        "w": (col(weight) if weight else lit(1)).cast("double"),
    }


def _freeze_gc() -> None:
    """Freeze live objects: a Python worker runs GC after every task, and scanning its modules is slower than a pass."""
    if len(gc.get_objects()) > MAX_UNFROZEN_OBJECTS:
        gc.collect()
        gc.freeze()


def _merge_sums(partial_sums: Iterable[Sums]) -> Sums:
    total: Sums = {}
    for sums in partial_sums:
        for key, value in sums.items():
            total[key] = total[key] + value if key in total else value
    return total


def _row(
    part: int, block: Block | None = None, sums: Sums | None = None
) -> pa.RecordBatch:
    """Build a single-row batch that holds either a pickled block or pickled sums."""
    arrays = (
        pa.array([None if value is None else cloudpickle.dumps(value)], pa.binary())
        for value in (block, sums)
    )
    return pa.record_batch(
        [pa.array([part], pa.int32()), *arrays], ["part", "block", "sums"]
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches sorted by fit at block boundaries, yielding each slice keyed by its fit id and block index."""
    rows_seen: dict[int, int] = {}
    for batch in batches:
        while len(batch):
            fit_ids = batch["_fit"].to_numpy()
            block_index, offset = divmod(
                rows_seen.setdefault(fit_id := int(fit_ids[0]), 0), block_rows
            )
            size = min(int((fit_ids == fit_id).sum()), block_rows - offset)
            yield (fit_id, block_index), batch[:size]
            batch, rows_seen[fit_id] = batch[size:], rows_seen[fit_id] + size


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    for (fit_id, _), slices in groupby(
        _split_batches(batches, block_rows), itemgetter(0)
    ):
        table = pa.Table.from_batches(batch for _, batch in slices)
        arrays = {
            name: table[name].to_numpy().copy()
            for name in table.column_names
            if name[0] != "_"
        }
        part = table["_part"][0].as_py()
        yield _row(
            part,
            Block(
                fit=fit_id, part=part, x=to_feature_matrix(table["_features"]), **arrays
            ),
        )


def _sum_serialized_rows(rows: pa.Table) -> Sums:
    return _merge_sums(
        pickle.loads(rows["sums"][i].as_buffer())
        for i in np.argsort(rows["part"].to_numpy())
    )


def _merge_group(group: pa.Table) -> pa.Table:
    return pa.Table.from_batches(
        [_row(group["parent"][0].as_py(), sums=_sum_serialized_rows(group))]
    )


def _partition_id(rows: Mapping[int, int], num_partitions: int) -> Column:
    """Assign each fit a contiguous range of partitions, so that a task returns sums for only a few fits."""
    offsets = dict(zip(rows, accumulate(rows.values(), initial=0)))
    fit_offset, fit_size = (
        recode(col("_fit"), counts or {0: 0}).cast("long") for counts in (offsets, rows)
    )
    return floor(
        (fit_offset * num_partitions + fit_size * pmod("_draw", num_partitions))
        / max(sum(rows.values()), 1)
    )


class LocalBlock:
    """Task-local view of a fit with a single block. No aggregation is needed, so a pass is a direct function call."""

    def __init__(self, block: Block):
        self.rows = {block.fit: len(block.x)}
        self.width = block.x.shape[1]
        self._block = block

    def total(self, step: Callable[[Block], Sums]) -> Sums:
        return step(self._block)

    advance = total


class DistributedBlocks:
    """The cached blocks of all fits. Use as a context manager to unpersist them on exit.

    ``state_width`` is the number of values per row that passes will add to the blocks. If ``split_small`` is false
    and no fit exceeds ``MAX_UNSPLIT_CELLS``, each fit stays in a single block and ``unsplit`` is true. ``width`` is
    the maximum number of feature values in a row, counting only the stored entries of sparse vectors.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        columns: Mapping[str, Column],
        by: str | None = None,
        state_width: int = 0,
        split_small: bool = True,
    ):
        projections = {
            "_draw": draw(keys, "blocks"),
            "_features": to_arrow_features(rows, FEATURES),
            **columns,
        }
        projected_df = rows.select(
            fit_id_column(by),
            *(column.alias(name) for name, column in projections.items()),
        )
        row_width = F.size(
            "_features.values" if is_vector_column(rows, FEATURES) else "_features"
        )
        fit_sizes = sorted(
            projected_df.groupBy("_fit").agg(F.count("*"), F.max(row_width)).collect()
        )
        self.rows = {fit_id: count for fit_id, count, _ in fit_sizes}
        self.width = max((width for _, _, width in fit_sizes), default=0)
        row_cells = self.width + len(columns)
        total_cells = sum(self.rows.values()) * (row_cells + state_width)
        max_fit_rows = max(self.rows.values(), default=0)
        self.unsplit = (
            not split_small and max_fit_rows * self.width <= MAX_UNSPLIT_CELLS
        )
        if self.unsplit:
            self.parts = max(self.rows, default=0) + 1
        else:
            min_partitions = min(SMALL_INPUT_PARTITIONS, max_fit_rows // MIN_BLOCK_ROWS)
            self.parts = max(
                2, min_partitions, math.ceil(total_cells / MAX_PARTITION_CELLS)
            )
        partition_id = (
            pmod("_fit", self.parts)
            if self.unsplit
            else _partition_id(self.rows, self.parts)
        )
        assigned_df = projected_df.withColumn("_part", partition_id.cast("int"))
        block_rows = (
            max_fit_rows
            if self.unsplit
            else math.ceil(MAX_BLOCK_CELLS / max(row_cells, 1))
        )
        sorted_df = assigned_df.repartitionById(
            self.parts, "_part"
        ).sortWithinPartitions("_fit", "_draw")
        self._packed = materialize(
            sorted_df.mapInArrow(partial(_pack_blocks, block_rows=block_rows), SCHEMA)
        )
        self._spark, self._records = rows.sparkSession, self._packed.rdd.persist(
            STORAGE
        )
        self._passes = self._largest_sums = 0

    def __enter__(self) -> DistributedBlocks:
        return self

    def __exit__(self, *_) -> None:
        self._records.unpersist()

    def total(self, step: Callable[[Block], Sums]) -> Sums:
        """Run ``step`` on every block and sum the returned arrays by key."""
        return self._gather(self._map(step, keep_blocks=False))

    def advance(self, step: Callable[[Block], Sums]) -> Sums:
        """Like ``total``, but persist the updated blocks. ``step`` must be deterministic, as task retries rerun it."""
        self._passes += 1
        previous_rdd, self._records = self._records, self._map(
            step, keep_blocks=True
        ).persist(STORAGE)
        # The Python reference to the parent RDD would stop Spark's ContextCleaner from removing earlier checkpoints.
        self._records.prev = None
        if self._passes % PASSES_PER_CHECKPOINT == 0:
            self._records.checkpoint()
        sums = self._gather(self._records)
        previous_rdd.unpersist()
        return sums

    def in_tasks(
        self, func: Callable[[LocalBlock, int], dict], num_shards: int
    ) -> dict:
        """Run ``func(block, shard)`` in one task per fit and shard, and merge the results. For unsplit fits only."""

        def run_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for payload, task_id in zip(batch["block"], batch["task"].to_pylist()):
                    yield _row(
                        task_id,
                        sums=func(
                            LocalBlock(pickle.loads(payload.as_buffer())),
                            task_id % num_shards,
                        ),
                    )

        tasks_df = self._packed.selectExpr(
            "block",
            f"explode(sequence(part * {num_shards}, (part + 1) * {num_shards} - 1)) task",
        )
        return _sum_serialized_rows(
            tasks_df.repartitionById(self.parts * num_shards, "task")
            .mapInArrow(run_tasks, SCHEMA)
            .toArrow()
        )

    def _map(self, step: Callable[[Block], Sums], keep_blocks: bool) -> RDD:
        def process_partition(records: Iterable[tuple]) -> Iterator[tuple]:
            _freeze_gc()
            sums, block = {}, None
            for block in (
                pickle.loads(payload)
                for _, payload, _ in records
                if payload is not None
            ):
                sums = _merge_sums([sums, step(block)])
                if keep_blocks:
                    yield block.part, cloudpickle.dumps(block), None
            if block is not None:
                yield block.part, None, cloudpickle.dumps(sums)

        return self._records.mapPartitions(process_partition)

    def _gather(self, records: RDD) -> Sums:
        """Merge the per-partition sums in a fixed order, so that floating-point rounding is reproducible.

        The larger the sums in earlier passes, the fewer are merged in one task or collected to the driver at once.
        """
        records = records.filter(itemgetter(2))
        merge_limit = max(
            1, min(MERGE_FAN_IN, MERGE_BYTES // max(self._largest_sums, 1))
        )
        payloads = (
            records.map(itemgetter(2)).collect()
            if self.parts <= merge_limit
            else self._merged(records, merge_limit)
        )
        self._largest_sums = max([self._largest_sums, *map(len, payloads)])
        return _merge_sums(map(pickle.loads, payloads))

    def _merged(self, records: RDD, merge_limit: int) -> list[bytes]:
        """Tree-aggregate the sums on the executors until at most ``merge_limit`` remain, then collect them."""
        sums_df = self._spark.createDataFrame(records, SCHEMA)
        num_groups = self.parts
        fan_in = max(2, merge_limit)
        while num_groups > merge_limit:
            children_df = sums_df.selectExpr(
                "part", f"int(part DIV {fan_in}) AS parent", "sums"
            )
            sums_df = children_df.groupBy("parent").applyInArrow(_merge_group, SCHEMA)
            num_groups = math.ceil(num_groups / fan_in)
        return (
            sums_df.select("part", "sums").toArrow().sort_by("part")["sums"].to_pylist()
        )
