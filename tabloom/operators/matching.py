"""Shared helpers for nearest-neighbour search: point deduplication, cogrouping in bounded blocks, and ranking."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    dense_rank,
    first,
    greatest,
    isnull,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tabloom.operators.lookup import Lookup, attach
from tabloom.operators.ordering import top_k_per_key, place
from tabloom.session import materialize, spread

QUERY_KEY = ["space", "query"]

Transform = Callable[[DataFrame], DataFrame]

# Flattens the neighbours in ``found`` into one (distance, member) struct per member.
CANDIDATES_EXPR = "flatten(transform(found, f -> transform(f.members, m -> struct(f.distance AS distance, m AS member))))"


def _point_key_columns(df: DataFrame, *scope_cols: str) -> dict[str, Column]:
    """Return two 64-bit hash columns that together identify a point, because sorting by the full point is slow."""
    # xxhash64 skips nulls, so include the null mask in the hash.
    null_mask = (
        [transform("point", isnull)]
        if isinstance(df.schema["point"].dataType, ArrayType)
        else []
    )
    return {
        name: xxhash64(lit(name), *scope_cols, "point", *null_mask)
        for name in ("order", "check")
    }


def deduplicate_points(
    points_df: DataFrame, k: int, persist_fn: Transform = materialize
) -> DataFrame:
    """Deduplicate points within each space, collecting their ``members`` and assigning one ``cell`` per space.

    Only the first ``k`` members of a point can be among the ``k`` nearest neighbours, so the rest are dropped.
    """
    with_cell_df = points_df.selectExpr(
        "xxhash64(space) AS cell", "space", "point", "member"
    )
    key_cols = _point_key_columns(with_cell_df, "cell")
    return persist_fn(
        top_k_per_key(with_cell_df.withColumns(key_cols), list(key_cols), ["member"], k)
        .groupBy(*key_cols, "cell", "space")
        .agg(first("point").alias("point"), collect_list("member").alias("members"))
    )


def search_distinct_points(
    queries_df: DataFrame, search_fn: Transform, persist_fn: Transform = materialize
) -> DataFrame:
    """Run ``search_fn`` on the distinct query points and join the results back to every query."""
    point_key = struct(
        *(
            hash_col.alias(name)
            for name, hash_col in _point_key_columns(queries_df).items()
        )
    )
    keyed_df = persist_fn(
        queries_df.select(*QUERY_KEY, "point", point_key.alias("spot"))
    )
    distinct_df = keyed_df.groupBy("space", col("spot").alias("query")).agg(
        first("point").alias("point")
    )
    grouped_results = search_fn(spread(persist_fn(distinct_df))).groupBy(
        "space", col("query").alias("spot")
    )
    neighbours_df = grouped_results.agg(
        collect_list(struct("distance", "member", "place")).alias("nearest")
    )
    return attach(
        keyed_df.drop("point"), neighbours_df, ["space", "spot"], "inner"
    ).selectExpr(*QUERY_KEY, "inline(nearest)")


def select_nearest_members(
    candidates_df: DataFrame, k: int, max_distance_variants: int = 1
) -> DataFrame:
    """Return each query's ``k`` nearest distinct members, ranked in ``place``.

    The limit is also applied before the shuffle. A member may appear in the candidates any number of times, with
    at most ``max_distance_variants`` distinct distances due to floating-point rounding.
    """
    rank = dense_rank().over(
        Window.partitionBy(*QUERY_KEY).orderBy("distance", "member")
    )
    top_candidates_df = candidates_df.withColumn("rank", rank).where(
        col("rank") <= k * max_distance_variants
    )
    distinct_df = top_candidates_df.groupBy(*QUERY_KEY, "member").agg(
        F.min("distance").alias("distance")
    )
    return distinct_df.withColumn(
        "place", place(["distance", "member"], QUERY_KEY)
    ).where(col("place") <= k)


def cogroup_in_blocks(
    probes_df: DataFrame,
    points_df: DataFrame,
    block_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    probes_per_task: int,
    points_per_task: float = math.inf,
    weight_expr: str = "1",
) -> DataFrame:
    """Apply ``block_fn`` to the query probes and indexed points of every ``cell`` that has both.

    Oversized cells are hash-partitioned into blocks, probes by ``query`` and points by ``order``, and every probe
    block is paired with every point block. Each probe counts as the SQL ``weight_expr`` towards ``probes_per_task``.
    Both sides reach ``block_fn`` in a deterministic order. Each input is scanned twice.
    """
    combined_df = probes_df.selectExpr(
        "cell", f"{weight_expr} AS visits", "0 AS hosts"
    ).union(points_df.selectExpr("cell", "0", "1"))
    counts_df = (
        combined_df.groupBy("cell")
        .sum("visits", "hosts")
        .toDF(*combined_df.columns)
        .where("visits > 0 AND hosts > 0")
    )
    num_blocks = greatest(ceil(col("hosts") / points_per_task), lit(1)).alias("blocks")
    block_counts = Lookup.of(
        counts_df.select(
            "cell", ceil(col("visits") / probes_per_task).alias("copies"), num_blocks
        )
    )
    left = block_counts.attach(
        probes_df.withColumn("draw", xxhash64("query")), ["cell"], "inner"
    ).selectExpr(
        *probes_df.columns,
        "draw",
        "pmod(draw, copies) AS copy",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    # Both sides may derive from the same DataFrame. Re-alias the point columns to avoid self-join ambiguity.
    right = block_counts.attach(
        points_df.toDF(*points_df.columns), ["cell"], "inner"
    ).selectExpr(
        *points_df.columns,
        "explode(sequence(0, copies - 1)) AS copy",
        "pmod(order, blocks) AS block",
    )
    arrow_schema = to_arrow_schema(schema.toNullable())

    def process_block(probes: pa.Table, points: pa.Table) -> pa.Table:
        if not (len(probes) and len(points)):
            return arrow_schema.empty_table()
        return (
            block_fn(probes.sort_by("draw"), points.sort_by("order"))
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    cogrouped = left.groupBy("cell", "copy", "block").cogroup(
        right.groupBy("cell", "copy", "block")
    )
    return cogrouped.applyInArrow(
        lambda probes, points: process_block(probes, points), schema.toNullable()
    )


def neighbours_schema(points_df: DataFrame) -> StructType:
    """Return the schema of ``found``, an array with the ``distance`` and ``members`` of each neighbouring point."""
    return points_df.selectExpr(
        "array(named_struct('distance', 0D, 'members', members)) AS found"
    ).schema


def with_neighbours(
    probes: pa.Table,
    points: pa.Table,
    neighbour_indices: np.ndarray,
    distances: np.ndarray,
) -> pa.Table:
    """Append ``found``, given one row of indices into ``points`` per probe. Non-finite distances are skipped."""
    is_finite = np.isfinite(distances)
    members = points["members"].take(neighbour_indices[is_finite]).combine_chunks()
    neighbours = pa.StructArray.from_arrays(
        [distances[is_finite], members], ["distance", "members"]
    )
    offsets = np.append(0, is_finite.sum(axis=1).cumsum()).astype(np.int32)
    return probes.append_column("found", pa.ListArray.from_arrays(offsets, neighbours))
