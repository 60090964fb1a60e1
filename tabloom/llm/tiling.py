"""Partition pairwise comparisons within groups into bounded-size tiles, skipping pairs resolved by a group's centre.

A group that fits in one block is a single tile. An oversized group is assigned a centre, and the members close to it
form its core. Core members are known to belong together, so they are not compared with each other. The other members
form the periphery (``rim`` in column names). Core and periphery are split into blocks, and each periphery block is
paired with every block to form a tile. A large cluster of near-duplicates therefore takes linear work.

A similarity chain, such as the revisions of a page, has no centre and is almost all periphery. A large periphery is
therefore first partitioned into cells by each member's largest candidate bucket, and two blocks form a tile only if
their cells share a bucket. Every candidate pair still falls in exactly one tile, and chains also take linear work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tabloom.llm.corpus import join_annotations, map_batches, store, make_text_udf
from tabloom.operators.lookup import attach
from tabloom.session import create_local_dataframe

LINKS_SCHEMA = "node long, other long, links long"

# Up to this many periphery blocks, pairing all blocks shuffles no more data than partitioning into cells would.
SMALL_PERIPHERY_LIMIT = 4

# Members of buckets that hold at least this fraction of their group overlap too much to be worth partitioning.
CENTRAL_SHARE = 1 / 16
CORE_CELL, CENTRAL_CELL = -1, -2


class CoreStrategy(NamedTuple):
    """Callbacks that compute a centre from one block's payloads and test whether a payload is close to that centre."""

    centre_of: Callable[[list[bytes]], bytes]
    includes: Callable[[bytes, bytes], bool]


def required_block_count(load: Column) -> Column:
    """Return an aggregate for the number of blocks needed, where ``load`` is the fraction of a block a member fills."""
    return least(ceil(F.sum(load)), count(load))


def _mark_cores(oversized: DataFrame, core_strategy: CoreStrategy) -> DataFrame:
    """Add the boolean ``core`` column.

    Centres are computed from each group's first block. A poor centre affects performance but not results.
    """

    def compute_centres(batch: pa.RecordBatch) -> list:
        return [
            batch["group"],
            [core_strategy.centre_of(sample.as_py()) for sample in batch["sample"]],
        ]

    def is_core(payloads: pa.Array, centres: pa.Array) -> list[bool]:
        pairs = zip(payloads.to_pylist(), centres.to_pylist())
        return [
            centre is not None and bool(core_strategy.includes(payload, centre))
            for payload, centre in pairs
        ]

    first_blocks = oversized.where("pmod(xxhash64(node), blocks) = 0").groupBy("group")
    samples = first_blocks.agg(sort_array(collect_list("payload")).alias("sample"))
    centres = map_batches(samples, compute_centres, "group long, centre binary")
    with_centres = join_annotations(oversized, centres, {"group": col("group")})
    return store(
        with_centres.withColumn(
            "core", make_text_udf(is_core, "boolean")("payload", "centre")
        ).drop("centre")
    )


def _add_group_stats(members: DataFrame) -> DataFrame:
    """Add each group's node and block counts, and its core's total copies and smallest node id (``hub``)."""
    in_core = col("core")
    group_stats = members.groupBy("group").agg(
        count("*").alias("nodes"),
        required_block_count(when(~in_core, col("load"))).alias("rim_blocks"),
        required_block_count(when(in_core, col("load"))).alias("core_blocks"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        F.min(when(in_core, col("node"))).alias("hub"),
    )
    return join_annotations(members, group_stats, {"group": col("group")})


def _pair_all_blocks(members: DataFrame) -> DataFrame:
    """Assign each member a ``block`` and emit one row per ``partner`` block.

    Periphery members are paired with all blocks, and core members with periphery blocks only.
    """
    return members.selectExpr(
        "*",
        "IF(core, rim_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), rim_blocks)) AS block",
        "explode(sequence(0, rim_blocks + IF(core, 0, core_blocks) - 1)) AS partner",
    )


def _partition_into_cells(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return each node's ``cell``, its ``block`` within that cell, and the ``paths`` of the few buckets it is in."""
    cell_expr = f"""CASE WHEN core THEN {CORE_CELL} WHEN home.size >= nodes * {CENTRAL_SHARE} THEN {CENTRAL_CELL}
        ELSE shiftrightunsigned(home.path, 1) END AS cell"""
    node_cells = store(
        members.join(buckets, "node")
        .groupBy("node", "group", "core", "load", "nodes")
        .agg(
            F.max(struct("size", "path")).alias("home"),
            collect_set("path").alias("paths"),
        )
        .selectExpr("group", "node", "load", "paths", cell_expr)
    )
    cells = node_cells.groupBy("group", "cell").agg(
        required_block_count(col("load")).alias("parts")
    )
    block_expr = "xxhash64(cell, pmod(xxhash64(node), parts)) AS block"
    return store(
        attach(node_cells, cells, ["group", "cell"]).selectExpr(
            "group", "node", "paths", "cell", block_expr
        )
    )


def _pair_nearby_blocks(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Assign each member a ``block`` and emit one row per ``partner`` block whose cell shares a bucket with its own."""
    node_blocks = _partition_into_cells(members, buckets)
    cell_buckets = store(
        node_blocks.select("group", "cell", explode("paths").alias("path")).distinct()
    )
    adjacent = (
        cell_buckets.join(
            cell_buckets.withColumnRenamed("cell", "other"), ["group", "path"]
        )
        .where(f"cell != {CORE_CELL} OR other != {CORE_CELL}")
        .select("group", "cell", "other")
        .distinct()
    )
    blocks = store(node_blocks.select("group", "cell", "block").distinct())
    pairs = adjacent.join(blocks, ["group", "cell"]).join(
        blocks.toDF("group", "other", "partner"), ["group", "other"]
    )
    return members.join(
        node_blocks.join(pairs, ["group", "block"]).select("node", "block", "partner"),
        "node",
    )


def _gather(assignments: DataFrame) -> DataFrame:
    low = least("block", "partner").alias("low")
    high = greatest("block", "partner").alias("high")
    members = sort_array(
        collect_list(struct("node", "block", "copies", "payload"))
    ).alias("members")
    return (
        assignments.groupBy("group", low, high)
        .agg(members)
        .selectExpr("members", "low = high AS diagonal")
    )


def build_tiles(
    members: DataFrame, core_strategy: CoreStrategy, buckets: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the tiles covering every pair not within a core, and the links within cores (``LINKS_SCHEMA``).

    Each input row has ``group``, ``node``, ``copies``, a binary ``payload``, ``load``, and the number of ``blocks`` its
    group needs. Each tile has ``members`` sorted by node, and is ``diagonal`` if it pairs a block with itself. For each
    core member, ``other`` is the core's smallest node id and ``links`` is the total copies of the other core members.

    If given, ``buckets`` (``node``, ``path``, ``size``) must list every member. Pairs sharing no bucket may be skipped.
    """
    single_block = members.where("blocks = 1").withColumns(
        {"block": lit(0), "partner": lit(0)}
    )
    if (oversized := store(members.where("blocks > 1"))).isEmpty():
        return _gather(single_block), create_local_dataframe(
            members.sparkSession, [], LINKS_SCHEMA
        )
    with_stats = _add_group_stats(_mark_cores(oversized, core_strategy))
    has_large_periphery = lit(buckets is not None) & (
        col("rim_blocks") > SMALL_PERIPHERY_LIMIT
    )
    multi_block = _pair_all_blocks(
        with_stats.where("rim_blocks > 0").where(~has_large_periphery)
    )
    if not (large_periphery_groups := with_stats.where(has_large_periphery)).isEmpty():
        multi_block = multi_block.unionByName(
            _pair_nearby_blocks(large_periphery_groups, buckets)
        )
    core_links = with_stats.where("core").selectExpr(
        "node", "hub AS other", "core_copies - copies AS links"
    )
    return (
        _gather(single_block.union(multi_block.select(*single_block.columns))),
        core_links,
    )


def tile_slices(batch: pa.RecordBatch) -> Iterator[slice]:
    """Return each tile's slice of the batch's flattened ``members`` array."""
    ends = np.cumsum(pc.list_value_length(batch["members"]).to_numpy()).tolist()
    return (slice(*bounds) for bounds in pairwise([0, *ends]))
