"""One-hot, multi-hot and ordinal encoders for categorical columns and flags.

Every encoder stores its levels in a DataFrame, so there is no limit on column cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from tabloom.features.base import FEATURES, Fitted, Learner
from tabloom.functions.numeric import feature_array, sparse_vector
from tabloom.operators.lookup import Lookup, attach
from tabloom.operators.ordering import top_k_per_key, add_row_numbers, running_totals
from tabloom.operators.reshape import level_sort_key, melt_levels
from tabloom.session import materialize, create_local_dataframe


def _distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        melt_levels(df, columns)
        .dropna()
        .distinct()
        .withColumn("number", level_sort_key(df))
    )


def build_one_hot_vector(
    active_indices: Column, width: int, numeric_cols: Sequence[str] = ()
) -> Column:
    """Build a sparse vector of ``width`` binary features followed by the values of ``numeric_cols``.

    ``active_indices`` lists the binary features set to 1, in ascending order. Null numeric values are treated as 0.
    MLlib requires at least one feature, so a zero-length vector is padded with a constant 0 feature.
    """
    # Omit zeros: MLlib's factorisation machine fails on sparse vectors that store explicit zeros.
    numeric_values = feature_array(numeric_cols)
    numeric_indices = array_compact(
        transform(numeric_values, lambda x, i: when(x != 0, i + width))
    )
    values = concat(
        array_repeat(lit(1.0), size(active_indices)),
        F.filter(numeric_values, lambda x: x != 0),
    )
    return sparse_vector(
        max(width + len(numeric_cols), 1),
        concat(active_indices, numeric_indices),
        values,
    )


def get_feature_names(
    binary_names_df: DataFrame, width: int, numeric_cols: Sequence[str]
) -> DataFrame:
    """Return the ``feature`` name for each ``slot`` (index) of ``build_one_hot_vector``, given the binary names."""
    numeric_df = create_local_dataframe(
        binary_names_df.sparkSession,
        enumerate(numeric_cols, width),
        "slot int, feature string",
    )
    return binary_names_df.unionByName(numeric_df)


def map_array_items(
    df: DataFrame,
    column: str,
    lookup: Lookup,
    key_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Look up the elements of an array ``column`` by ``key_col`` and collect ``value_col`` into ``output_col``.

    The result is sorted and deduplicated, and unmatched elements are dropped. Only distinct arrays are exploded.
    """
    exploded_df = (
        df.select(column)
        .distinct()
        .select(column, explode_outer(column).alias(key_col))
    )
    mapped_df = (
        lookup.attach(exploded_df, [key_col])
        .groupBy(column)
        .agg(sort_array(collect_set(value_col)).alias(output_col))
    )
    return attach(df.drop(output_col), mapped_df, [column])


@dataclass(eq=False)
class OneHotIndexer(Learner):
    """One-hot encodes wide-format columns, assigning each fitted level a zero-based vector index in column order.

    With ``drop_first``, the smallest level of each column is dropped.
    """

    columns: Sequence[str]
    drop_first: bool = False

    def _fit(self, df: DataFrame) -> OneHotIndexerModel:
        position = array_position(lit(list(self.columns)), col("column_name"))
        levels_df = _distinct_levels(df, self.columns).withColumn("position", position)
        if self.drop_first:
            levels_df = materialize(levels_df)
            levels_df = levels_df.subtract(
                top_k_per_key(levels_df, ["column_name"], ["number", "level"])
            )
        indexed_df = add_row_numbers(levels_df, ["position", "number", "level"])
        lookup = Lookup.of(
            indexed_df.selectExpr("column_name", "level", "int(place - 1) AS slot")
        )
        return OneHotIndexerModel(self.columns, lookup, lookup.table.count())


@dataclass(eq=False)
class OneHotIndexerModel(Fitted):
    """Adds ``<column>_slot``, the column's active vector index, which is null for null or unseen levels."""

    columns: Sequence[str]
    book: Lookup
    width: int

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.book.attach_levels(df, self.columns)

    def flags(self) -> Column:
        """Return each column's active feature name ``<column>_<level>``, or null if none. Requires transformed rows."""
        names = (
            when(isnotnull(f"{name}_slot"), concat_ws("_", lit(name), name))
            for name in self.columns
        )
        return array(*names)

    def slots(self) -> Column:
        """Return the active vector indices in ascending order. Requires transformed rows."""
        return array_remove(
            array(*(coalesce(f"{name}_slot", lit(-1)) for name in self.columns)), -1
        )

    def vector(self) -> Column:
        """Return all one-hot features as a single sparse MLlib vector. Requires transformed rows."""
        return build_one_hot_vector(self.slots(), self.width)

    def slot_names(self) -> DataFrame:
        """Return the ``feature`` name for each ``slot`` (vector index)."""
        return self.book.table.select(
            "slot", concat_ws("_", "column_name", "level").alias("feature")
        )


@dataclass(eq=False)
class OneHotAssembler(Fitted):
    """Assembles a sparse ``features`` vector from one-hot features followed by numeric columns."""

    slots: OneHotIndexerModel
    numeric: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        indexed_df = self.slots.transform(df).withColumn("_slots", self.slots.slots())
        vector = build_one_hot_vector(col("_slots"), self.slots.width, self.numeric)
        return indexed_df.select(*df.drop(FEATURES).columns, vector.alias(FEATURES))

    def feature_names(self) -> DataFrame:
        """Return the ``feature`` name for each ``slot`` (vector index)."""
        return get_feature_names(
            self.slots.slot_names(), self.slots.width, self.numeric
        )


def build_category_index(
    df: DataFrame, columns: Sequence[str], min_count: int, train_condition: str = "true"
) -> DataFrame:
    """Index each column's levels from 1 in sorted order, and compute its vocabulary size and embedding width.

    A level gets code 0 instead if it has fewer than ``min_count`` rows, or no row matching the SQL predicate
    ``train_condition``. The remaining levels are not renumbered.
    """
    counts_df = (
        melt_levels(
            df.withColumn("_training", expr(train_condition)), columns, ["_training"]
        )
        .dropna(subset="level")
        .groupBy("column_name", "level")
        .agg(count("*").alias("occurrences"), bool_or("_training").alias("trained"))
        .withColumns({"number": level_sort_key(df), "levels": lit(1)})
    )
    return running_totals(
        counts_df, ["column_name"], ["number", "level"], ["levels"]
    ).selectExpr(
        "column_name",
        "level",
        "occurrences",
        f"int(IF(trained AND occurrences >= {int(min_count)}, levels_upto, 0)) AS code",
        "int(levels_total + 1) AS vocabulary_size",
        "int(ceil(sqrt(levels_total + 1))) AS embedding_width",
    )


@dataclass(eq=False)
class CategoryIndexer(Learner):
    """Fits a level-to-code mapping using ``build_category_index``."""

    columns: Sequence[str]
    min_count: int = 1
    is_training: str = "true"

    def _fit(self, df: DataFrame) -> CategoryIndexerModel:
        index_df = build_category_index(
            df, self.columns, self.min_count, self.is_training
        )
        return CategoryIndexerModel(
            self.columns,
            Lookup.of(
                index_df.where("code > 0").select("column_name", "level", "code")
            ),
        )


@dataclass(eq=False)
class CategoryIndexerModel(Fitted):
    """Adds ``<column>_code``, which is 0 for null, rare and unseen levels."""

    columns: Sequence[str]
    book: Lookup

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.book.attach_levels(df, self.columns, "coalesce({}, 0)")


def code_column_names(columns: Sequence[str]) -> list[str]:
    """Return the names of the code columns that encoders add for ``columns``."""
    return [f"{name}_code" for name in columns]


@dataclass(eq=False)
class MultiHotEncoder(Learner):
    """Encodes an array of flag names as binary features, one per fitted name, in code point order."""

    column: str

    def _fit(self, df: DataFrame) -> MultiHotEncoderModel:
        names_df = df.select(explode(self.column).alias("feature")).dropna().distinct()
        lookup = Lookup.of(
            add_row_numbers(names_df, ["feature"]).selectExpr(
                "int(place - 1) AS slot", "feature"
            )
        )
        return MultiHotEncoderModel(self.column, lookup, lookup.table.count())


@dataclass(eq=False)
class MultiHotEncoderModel(Fitted):
    """Encodes known flags as ``slots`` (indices) and sparse ``features``. ``book`` maps ``feature`` to ``slot``."""

    column: str
    book: Lookup
    width: int

    def _transform(self, df: DataFrame) -> DataFrame:
        indexed_df = map_array_items(
            df, self.column, self.book, "feature", "slot", "slots"
        )
        return indexed_df.withColumn(
            FEATURES, build_one_hot_vector(col("slots"), self.width)
        )
