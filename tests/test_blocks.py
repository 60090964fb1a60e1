"""Tests for memory usage and checkpointing in passes over cached blocks."""

import gc

import numpy as np

from tabloom.models import blocks


def make_training_rows(spark, num_rows, num_fits):
    return spark.range(num_rows).selectExpr(
        "id", f"int(id % {num_fits}) AS fit", "array(double(id), 1D) AS features"
    )


def test_partition_is_read_in_blocks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCK_CELLS", 200)
    with blocks.DistributedBlocks(
        make_training_rows(spark, 3000, 3), ["id"], {}, "fit"
    ) as dataset:
        sizes = dataset.total(lambda block: {block.x.size: 1})
        sums = dataset.total(lambda block: {block.fit: block.x[:, 0].sum()})
    assert max(sizes) == 200 and sums == {
        fit: sum(range(fit, 3000, 3)) for fit in range(3)
    }


def test_each_fit_uses_dedicated_partitions(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_PARTITION_CELLS", 1000)
    with blocks.DistributedBlocks(
        make_training_rows(spark, 3000, 3), ["id"], {}, "fit"
    ) as dataset:
        assignments = dataset.total(lambda block: {(block.part, block.fit): 1})
    assert sorted(assignments) == [
        (partition_id, partition_id // 2) for partition_id in range(6)
    ]


def test_large_partial_sums_are_aggregated_before_collect(spark, monkeypatch):
    train_df = make_training_rows(spark, 2000, 1)
    collected = []
    original_to_arrow = type(train_df).toArrow
    monkeypatch.setattr(
        type(train_df),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    monkeypatch.setattr(blocks, "MAX_PARTITION_CELLS", 1000)
    monkeypatch.setattr(blocks, "MERGE_BYTES", 10_000)
    with blocks.DistributedBlocks(train_df, ["id"], {}) as dataset:
        for _ in range(2):
            assert (
                dataset.total(lambda block: {0: np.full(1000, len(block.x))})[0] == 2000
            ).all()
    assert collected[-1].nbytes < 10_000


def test_short_pass_skips_query_planning_and_has_few_gc_tracked_objects(
    spark, monkeypatch
):
    train_df = make_training_rows(spark, 2000, 1)
    with blocks.DistributedBlocks(train_df, ["id"], {}) as dataset:
        monkeypatch.setattr(type(train_df), "mapInArrow", None)
        gc_object_counts = dataset.total(
            lambda block: {block.part: len(gc.get_objects())}
        )
    assert (
        len(gc_object_counts) == dataset.parts
        and max(gc_object_counts.values()) < 25_000
    )


def test_block_updates_are_replayed_from_last_checkpoint_after_cache_loss(
    spark, monkeypatch
):
    def count_passes(block):
        block.passes = getattr(block, "passes", 0) + 1
        return {0: len(block.x) * block.passes}

    monkeypatch.setattr(blocks, "PASSES_PER_CHECKPOINT", 3)
    with blocks.DistributedBlocks(
        make_training_rows(spark, 100, 1), ["id"], {}
    ) as dataset:
        for num_passes in range(1, 6):
            assert dataset.advance(count_passes) == {0: 100 * num_passes}
            assert dataset._records.isCheckpointed() == (num_passes == 3)
            dataset._records.unpersist(blocking=True)
