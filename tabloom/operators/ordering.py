"""Ranks and running totals that avoid moving a whole table or group into a single window partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    row_number,
    spark_partition_id,
)

from tabloom.functions.sql_text import column_list_sql, quoted
from tabloom.operators.lookup import join_null_safe
from tabloom.session import materialize, partition_count, create_local_dataframe

Order = Sequence[str | Column]


def _partition_boundary_totals(
    partitioned_df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """For groups that span range partitions, return each column's total and its sum over preceding partitions.

    Only a partition's first and last groups can cross its boundaries, so there are at most two rows per partition.
    """
    group_window = f"PARTITION BY {column_list_sql(group_cols)}" if group_cols else ""
    preceding_window = f"{group_window} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    sum_exprs = [
        expr(f"sum({quoted(name)}) AS _sum_{index}")
        for index, name in enumerate(sum_cols)
    ]
    return (
        partitioned_df.groupBy("_range", *group_cols)
        .agg(*sum_exprs)
        .selectExpr(
            "_range",
            *map(quoted, group_cols),
            f"count(*) OVER ({group_window}) AS _ranges",
            *(
                f"sum(_sum_{index}) OVER ({preceding_window}) AS _before_{index}"
                for index in range(len(sum_cols))
            ),
            *(
                f"sum(_sum_{index}) OVER ({group_window}) AS _total_{index}"
                for index in range(len(sum_cols))
            ),
        )
        .where("_ranges > 1")
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``<col>_upto`` and the group total ``<col>_total`` for each of ``sum_cols``.

    Rows are range-partitioned about evenly, regardless of skew in ``group_cols``. Each partition is summed
    independently and then offset by the preceding partitions. ``order_by`` is ascending and must be unique within
    a group, so aggregate ties first.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    window_prefix = f"PARTITION BY {column_list_sql(['_range', *group_cols])} ORDER BY {column_list_sql(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING"
    # Spark coalesces a small table into a single partition, which needs no offsets.
    if has_multiple_partitions := partition_count(partitioned_df) > 1:
        partitioned_df = join_null_safe(
            partitioned_df,
            broadcast(_partition_boundary_totals(partitioned_df, group_cols, sum_cols)),
            ["_range", *group_cols],
        )
    total_exprs = []
    for index, name in enumerate(sum_cols):
        running_sum, group_total = (
            f"sum({quoted(name)}) OVER ({window_prefix} AND {frame_end})"
            for frame_end in ("CURRENT ROW", "UNBOUNDED FOLLOWING")
        )
        if has_multiple_partitions:
            running_sum = f"{running_sum} + coalesce(_before_{index}, 0)"
            group_total = f"coalesce(_total_{index}, {group_total})"
        total_exprs += [
            f"{running_sum} AS {quoted(name + '_upto')}",
            f"{group_total} AS {quoted(name + '_total')}",
        ]
    return partitioned_df.selectExpr(*map(quoted, df.columns), *total_exprs)


def add_row_numbers(
    df: DataFrame, order_by: Order, output_col: str = "place"
) -> DataFrame:
    """Add 1-based row numbers to a table of any size using one distributed sort. ``order_by`` must be unique."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        )
    )
    # Row IDs are consecutive within a partition, starting at 0 in the first and at a larger value in later ones.
    if partition_count(partitioned_df) <= 1:
        return partitioned_df.selectExpr(
            *map(quoted, df.columns), f"_row + 1 AS {quoted(output_col)}"
        )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(count("*"), F.max("_row")).collect()
    )
    cumulative_counts = accumulate(size for _, size, _ in partition_stats)
    offsets = [
        (index, end - last_id)
        for (index, _, last_id), end in zip(partition_stats, cumulative_counts)
    ]
    offsets_df = broadcast(
        create_local_dataframe(df.sparkSession, offsets, "_range int, _shift bigint")
    )
    return partitioned_df.join(offsets_df, "_range").selectExpr(
        *map(quoted, df.columns), f"_row + _shift AS {quoted(output_col)}"
    )


def place(order_by: Order, group_cols: Sequence[str] = ()) -> Column:
    """Rank a small report, such as one row per column or model. For large tables, use ``add_row_numbers``."""
    return row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))


def top_k(
    df: DataFrame, order_by: Order, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, numbered from 1. Each task emits only its local top ``k``."""
    return df.orderBy(*order_by).limit(k).withColumn(output_col, place(order_by))


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int = 1
) -> DataFrame:
    """Return the first ``k`` rows per key. Spark also applies the limit before the shuffle, which reduces skew."""
    return (
        df.withColumn("_place", place(order_by, keys))
        .where(col("_place") <= k)
        .drop("_place")
    )
