"""Skew-tolerant many-to-one joins against a lookup table.

The table is materialised once and its size is estimated. Small tables are broadcast; otherwise both sides are
shuffled and hot keys are salted to spread their rows across several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tabloom.functions.sql_text import quoted
from tabloom.session import materialize

BROADCAST_BYTES = 64 << 20

# A key is hot if its row count exceeds both ROWS_PER_SALT and 1 / MAX_HOT_KEYS of all rows.
ROWS_PER_SALT = 250_000
MAX_HOT_KEYS = 100_000


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the table's size in bytes as a hash relation, based on its actual values."""
    size_exprs = [f"{32 + 8 * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(
                f"coalesce(2L * octet_length(to_json({quoted(field.name)})), 0)"
            )
    return table.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def join_null_safe(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on columns of the same name, treating null join keys as equal."""
    key_aliases = {name: f"_key_{index}" for index, name in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in key_aliases.items()
    )
    return rows.join(table.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Sort-merge join that salts each hot key in proportion to its row count, replicating its table row per salt."""
    schema = rows.schema.toNullable()
    key_hash = xxhash64(*(col(name).cast(schema[name].dataType) for name in on)).alias(
        "_digest"
    )
    table = table.select("*", key_hash)
    # Derive salts from materialised row IDs, so duplicate rows are spread too and task retries are deterministic.
    rows = materialize(
        rows.select("*", key_hash, monotonically_increasing_id().alias("_row"))
    )
    skew_threshold = max(ROWS_PER_SALT, rows.count() // MAX_HOT_KEYS)
    # Fewer than MAX_HOT_KEYS key hashes can exceed the threshold, which bounds the size of this broadcast.
    hot_keys_df = rows.groupBy("_digest").count().where(col("count") > skew_threshold)
    salt_counts_df = broadcast(
        materialize(
            hot_keys_df.select(
                "_digest", ceil(col("count") / skew_threshold).alias("_salts")
            )
        )
    )
    num_salts = coalesce("_salts", lit(1))
    left = rows.join(salt_counts_df, "_digest", "left").withColumn(
        "_salt", pmod(xxhash64("_row"), num_salts)
    )
    right = table.join(salt_counts_df, "_digest", "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    temp_cols = ("_digest", "_salts", "_row")
    return join_null_safe(
        left.drop(*temp_cols), right.drop(*temp_cols).hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table and its estimated size in bytes, reusable across joins."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, table: DataFrame) -> Lookup:
        """Materialise ``table`` and estimate its size."""
        materialized_df = materialize(table)
        return cls(materialized_df, _estimate_size_bytes(materialized_df))

    def attach(
        self, rows: DataFrame, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the table to ``rows``. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        if self.size <= BROADCAST_BYTES:
            return join_null_safe(rows, broadcast(self.table), on, how)
        return _salted_join(rows, self.table, on, how)

    def attach_levels(
        self, rows: DataFrame, columns: Sequence[str], value_template: str = "{}"
    ) -> DataFrame:
        """Look up the values of ``columns`` in a table keyed by ``column_name`` and ``level``.

        Each non-key table column is added once per input column, as ``<column>_<name>``. ``value_template`` is the
        SQL for the added value, where ``{}`` is a placeholder for the looked-up value (null if there is no match).
        """
        value_cols = [
            name for name in self.table.columns if name not in ("column_name", "level")
        ]
        prefixed_df = self.table.toDF(*(f"_book_{name}" for name in self.table.columns))
        for column in columns:
            levels_df = prefixed_df.where(col("_book_column_name") == column).drop(
                "_book_column_name"
            )
            # Even in a large table, the subset for a low-cardinality column may be small enough to broadcast.
            lookup = (
                Lookup(levels_df, self.size)
                if self.size <= BROADCAST_BYTES
                else Lookup.of(levels_df)
            )
            keyed_df = rows.selectExpr(
                "*", f"CAST({quoted(column)} AS STRING) AS _book_level"
            )
            value_exprs = (
                f"{value_template.format(quoted('_book_' + name))} AS {quoted(f'{column}_{name}')}"
                for name in value_cols
            )
            rows = (
                lookup.attach(keyed_df, ["_book_level"])
                .selectExpr("*", *value_exprs)
                .drop(*prefixed_df.columns)
            )
        return rows


def attach(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a one-off lookup join of ``table`` to ``rows``. See ``Lookup``."""
    return Lookup.of(table).attach(rows, on, how)
