"""Column profiling. Each profile runs a small, fixed number of Spark jobs regardless of the column count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    bround,
    col,
    collect_set,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from tabloom.functions.sql_text import quoted
from tabloom.functions.text import word_count
from tabloom.operators.lookup import attach
from tabloom.operators.ordering import place
from tabloom.operators.quantiles import approximate_quartiles, describe_counts
from tabloom.operators.reshape import (
    level_sort_key,
    melt_levels,
    melt_measures,
    melt_pairs,
    numeric_columns,
    union_tagged,
)
from tabloom.session import materialize, create_local_dataframe

# HyperLogLog sketches use 2^14 registers, for a standard error under 1%.
DISTINCT_SKETCH_BITS = 14

# Minimum mean word count and distinct ratio for a string column to be classified as free text.
FREE_TEXT_WORDS = 3
FREE_TEXT_DISTINCT_RATIO = 0.01

# A numeric label with more distinct values than this is a regression target.
MAX_CLASSES = 20


def level_counts(
    rows: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` for each ``column_name`` and ``level``, including nulls."""
    return (
        melt_levels(rows, columns, group_cols)
        .groupBy(*group_cols, "column_name", "level")
        .agg(count("*").alias("n"))
    )


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Return the row count ``n`` for each non-null value of a column."""
    return rows.dropna(subset=column).groupBy(column).agg(count("*").alias("n"))


def _fill_missing_column_stats(
    report_df: DataFrame, columns: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Ensure one report row per column, even for an empty table, filling null ``count_cols`` with zero."""
    names_df = create_local_dataframe(
        report_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(report_df, "column_name", "left").fillna(0, list(count_cols))


def column_roles(
    rows: DataFrame, min_numeric_levels: int = 10, max_category_levels: int = 20
) -> DataFrame:
    """Infer each column's modelling role from its data type and exact distinct count."""
    counts_df = (
        level_counts(rows, rows.columns)
        .groupBy("column_name")
        .agg(F.sum("n").alias("table_rows"), count("level").alias("distinct_values"))
    )
    is_text = col("column_name").isin(
        [name for name, dtype in rows.dtypes if dtype == "string"]
    )
    role = (
        when(
            is_text & (col("distinct_values") > max_category_levels), "high_cardinality"
        )
        .when(is_text, "categorical")
        .when(col("distinct_values") < min_numeric_levels, "numeric_as_category")
        .otherwise("numeric")
    )
    return _fill_missing_column_stats(
        counts_df, rows.columns, ["table_rows", "distinct_values"]
    ).withColumn("column_role", role)


def frequency_profile(rows: DataFrame) -> DataFrame:
    """Return each column's cardinality and mean, min and max level frequency, ranked by ascending cardinality."""
    frequencies_df = (
        level_counts(rows, rows.columns)
        .dropna(subset="level")
        .groupBy("column_name")
        .agg(
            count("*").alias("levels"),
            bround(avg("n")).cast("bigint").alias("mean_frequency"),
            F.min("n").alias("min_frequency"),
            F.max("n").alias("max_frequency"),
        )
    )
    return _fill_missing_column_stats(
        frequencies_df, rows.columns, ["levels"]
    ).withColumn("place", place(["levels", "column_name"]))


def missing_values(rows: DataFrame) -> DataFrame:
    """Return each column's null count and null ratio, along with the number of rows that contain no nulls."""
    quoted_cols = [quoted(name) for name in rows.columns]
    counts_df = rows.selectExpr(
        "count(*) AS table_rows",
        f"count({', '.join(quoted_cols)}) AS complete_rows",
        f"array({', '.join(f'count_if({name} IS NULL)' for name in quoted_cols)}) AS counts",
    )
    nulls_per_column = explode(map_from_arrays(lit(rows.columns), "counts")).alias(
        "column_name", "nulls"
    )
    return counts_df.select("*", nulls_per_column).selectExpr(
        "column_name",
        "table_rows",
        "nulls",
        "try_divide(nulls, table_rows) AS null_ratio",
        "complete_rows",
    )


def summarize_columns(rows: DataFrame) -> DataFrame:
    """Compute exact column statistics: counts for all, the mode for text, and moments and quartiles for numbers."""
    counts_df = materialize(
        level_counts(rows, rows.columns).withColumn("value", level_sort_key(rows))
    )
    is_not_null = isnotnull("level")
    mode = F.min(
        when(is_not_null & isnull("value"), struct((-col("n")).alias("rank"), "level"))
    )
    general_stats_df = counts_df.groupBy("column_name").agg(
        F.sum(when(is_not_null, col("n"))).alias("non_null"),
        F.sum(when(~is_not_null, col("n"))).alias("nulls"),
        count("level").alias("distinct_values"),
        mode["level"].alias("top_value"),
        (-mode["rank"]).alias("top_count"),
    )
    numeric_stats_df = describe_counts(
        counts_df.select("column_name", "value", "n").dropna(), ["column_name"]
    ).drop("n")
    report_df = general_stats_df.join(numeric_stats_df, "column_name", "left")
    return _fill_missing_column_stats(
        report_df, rows.columns, ["non_null", "nulls", "distinct_values"]
    )


def summarize_columns_approx(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Estimate distinct counts and quartiles with fixed-size sketches, so raw values are never shuffled.

    Quartiles are not computed for ``keys``.
    """
    # Hash the values first because the HLL sketch ignores empty strings.
    level_hash = when(isnotnull("level"), xxhash64("level"))
    distinct_estimate = hll_sketch_estimate(
        hll_sketch_agg(level_hash, DISTINCT_SKETCH_BITS)
    )
    report_df = (
        melt_levels(rows, rows.columns)
        .groupBy("column_name")
        .agg(
            count("level").alias("non_null"),
            distinct_estimate.alias("distinct_estimate"),
        )
    )
    # The all-null placeholder keeps the output schema the same when the table has no numeric columns.
    measures_df = melt_measures(
        rows.withColumn("_none", lit(None)), [*numeric_columns(rows, keys), "_none"]
    )
    numeric_stats_df = measures_df.groupBy(col("measure").alias("column_name")).agg(
        F.min("value").alias("min_value"),
        *approximate_quartiles("value"),
        F.max("value").alias("max_value"),
    )
    return _fill_missing_column_stats(
        report_df.join(numeric_stats_df, "column_name", "left"),
        rows.columns,
        ["non_null", "distinct_estimate"],
    )


def _type_family(data_type: DataType) -> str:
    families = (
        (IntegralType, "integer"),
        (NumericType, "decimal"),
        (StringType, "text"),
    )
    return next(
        (name for base_type, name in families if isinstance(data_type, base_type)),
        data_type.simpleString(),
    )


def type_report(sources: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Report the stored and inferred type of every column in each source, compared with the first source.

    Also infer the problem type (binary, multiclass or regression) from the first source's ``label_col``.
    """
    schemas = {
        origin: {f.name: _type_family(f.dataType) for f in rows.schema}
        for origin, rows in sources.items()
    }
    base_origin = next(iter(sources))
    columns = list(
        dict.fromkeys(name for schema in schemas.values() for name in schema)
    )
    stored_types_df = create_local_dataframe(
        sources[base_origin].sparkSession,
        [
            (
                origin,
                name,
                schema.get(name, "absent"),
                schema.get(name) != schemas[base_origin].get(name),
            )
            for origin, schema in schemas.items()
            for name in columns
        ],
        "origin string, column_name string, stored_type string, differs boolean",
    )
    level, n = col("level"), col("n")
    value_stats_df = (
        union_tagged(
            {
                origin: level_counts(rows, rows.columns)
                for origin, rows in sources.items()
            }
        )
        .dropna(subset="level")
        .groupBy("origin", "column_name")
        .agg(
            count("*").alias("levels"),
            (count("*") / F.sum(n)).alias("distinct_ratio"),
            (
                F.sum(n * level.rlike(r"\A-?[0-9]++(\.[0-9]++)?\z").cast("int"))
                / F.sum(n)
            ).alias("numeric_share"),
            (F.sum(n * word_count(level)) / F.sum(n)).alias("mean_words"),
        )
    )
    is_text = col("stored_type") == "text"
    distinct_ratio = col("distinct_ratio")
    cardinality = col("levels")
    is_free_text = (
        is_text
        & (col("mean_words") >= FREE_TEXT_WORDS)
        & (distinct_ratio >= FREE_TEXT_DISTINCT_RATIO)
    )
    problem_type = (
        when(cardinality == 2, "binary")
        .when(is_text | (cardinality <= MAX_CLASSES), "multiclass")
        .otherwise("regression")
    )
    return (
        stored_types_df.join(value_stats_df, ["origin", "column_name"], "left")
        .withColumn(
            "special_type",
            when(is_free_text, "free_text").when(distinct_ratio == 1, "identifier"),
        )
        .withColumn(
            "problem_type",
            when(
                (col("origin") == base_origin) & (col("column_name") == label_col),
                problem_type,
            ),
        )
        .drop("levels")
    )


def find_unseen_levels(
    reference_df: DataFrame, incoming_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the levels in ``incoming_df`` that are absent from ``reference_df``.

    ``n`` is the level's row count and ``column_n`` is the sum of ``n`` over the column's unseen levels.
    """
    combined_df = union_tagged(
        {
            "known": reference_df.select(*columns),
            "incoming": incoming_df.select(*columns),
        },
        "_side",
    )
    unseen_df = materialize(
        melt_levels(combined_df, columns, ["_side"])
        .dropna(subset="level")
        .groupBy("column_name", "level")
        .agg(expr("IF(bool_and(_side = 'incoming'), count(*), NULL) AS n"))
        .dropna(subset="n")
    )
    # Safe to broadcast: at most one row per compared column.
    column_totals_df = unseen_df.groupBy("column_name").agg(
        F.sum("n").alias("column_n")
    )
    return unseen_df.join(broadcast(column_totals_df), "column_name")


def crosstabs(rows: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return contingency table counts ``n`` in long format, zero-filling missing combinations of observed levels.

    The second column of each pair should have low cardinality, such as a label: its levels are the table's columns.
    """
    columns = {name for pair in pairs for name in pair}
    strings_df = rows.select(*(col(name).cast("string") for name in sorted(columns)))
    pair_cols = ["x_name", "y_name"]
    counts_df = materialize(
        melt_pairs(strings_df, pairs)
        .dropna()
        .groupBy(*pair_cols, "x", "y")
        .agg(count("*").alias("n"))
    )
    y_levels_df = counts_df.groupBy(*pair_cols).agg(collect_set("y").alias("headings"))
    zeros_df = attach(
        counts_df.select(*pair_cols, "x").distinct(), y_levels_df, pair_cols
    ).select(*pair_cols, "x", explode("headings").alias("y"), lit(0).alias("n"))
    return (
        counts_df.unionByName(zeros_df)
        .groupBy(*pair_cols, "x", "y")
        .agg(F.sum("n").alias("n"))
    )
