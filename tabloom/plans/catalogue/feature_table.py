"""Catalogue feature table: log price and binary flags for category, gender and materials.

Flags are sparse and their names may differ only by case, so the table stores an array of active flag names
instead of one column per flag. ``catalogue_training_matrix`` exports it in wide format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    log1p,
    lower,
    sort_array,
    when,
)

from tabloom.features.encoding import MultiHotEncoder
from tabloom.functions.sql_text import double
from tabloom.functions.text import join_flags
from tabloom.operators.lookup import Lookup
from tabloom.operators.quantiles import describe
from tabloom.plans import job
from tabloom.plans.catalogue.products import OTHER, components, read_classified_products
from tabloom.session import run_concurrently, materialize
from tabloom.sources.flag_matrix import FlagMatrixLayout
from tabloom.sources.outputs import RunDate, RunFolder

FEATURE_JOB = "catalogue_features"
FEATURE_SCHEMA = (
    "row_no bigint, product_id string, log_price double, flags array<string>"
)


def _most_expensive_category(products_df: DataFrame) -> str | None:
    top_row = (
        describe(products_df, ["category"], "price")
        .orderBy(F.round("median", 6).desc(), "category")
        .first()
    )
    return top_row and top_row.category


def _flag_unless_baseline(baseline: str | None, prefix: str, column: str) -> Column:
    return when(col(column) != baseline, array(concat(lit(prefix), column))).otherwise(
        array()
    )


def build_product_features(products_df: DataFrame) -> DataFrame:
    """Return the keys, ``log_price`` and ``flags`` of the classified products that have a category.

    The category with the highest median price and the first gender in sort order are baselines and get no flag.
    Colour variants often lack a composition, so materials are merged across all products with the same name.
    """
    normalized_name = lower("product_name").alias("product_name")
    base_df = materialize(
        products_df.select(
            "row_no", "product_id", normalized_name, "price", "category", "gender"
        )
    )
    materials_df = (
        components(products_df)
        .groupBy("product_name")
        .agg(collect_set("material").alias("materials"))
    )
    baseline_category, baseline_gender, materials_lookup = run_concurrently(
        base_df.sparkSession,
        [
            lambda: _most_expensive_category(base_df),
            lambda: base_df.agg(F.min("gender")).first()[0],
            lambda: Lookup.of(materials_df),
        ],
    )
    flags = concat(
        _flag_unless_baseline(baseline_category, "productCategory_", "category"),
        _flag_unless_baseline(baseline_gender, "gender_", "gender"),
        coalesce("materials", array()),
    )
    enriched_df = materials_lookup.attach(
        base_df.where(col("category") != OTHER), ["product_name"]
    )
    log_price = log1p("price").alias("log_price")
    return enriched_df.select(
        "row_no", "product_id", log_price, sort_array(flags).alias("flags")
    )


def read_stored_features(
    spark: SparkSession, output_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Read the feature table that ``catalogue_feature_table`` wrote for ``run_date``."""
    return RunFolder.dated(spark, output_dir, FEATURE_JOB, run_date).read(
        "features", FEATURE_SCHEMA
    )


@job
def catalogue_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
) -> DataFrame:
    """Write the catalogue feature table and its list of binary features, and return the table as read back."""
    run_folder = RunFolder.dated(spark, output_dir, FEATURE_JOB, run_date)
    stored_df = run_folder.write(
        "features", build_product_features(read_classified_products(spark, data_dir))
    )
    run_folder.write(
        "feature_names",
        stored_df.select(explode("flags").alias("feature")).groupBy("feature").count(),
    )
    return stored_df.withColumn("flags", join_flags(col("flags")))


@job
def catalogue_training_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
) -> DataFrame:
    """Export the feature table as CSV with a named 0/1 column per feature, and summarise each column as read back.

    The summary covers rows with a non-null log price, giving the count and mean log price with and without each feature.
    """
    features_df = materialize(
        build_product_features(read_classified_products(spark, data_dir))
    )
    encoder = MultiHotEncoder("flags").fit(features_df)
    matrix_layout = FlagMatrixLayout.of(
        features_df, ["row_no", "product_id", "log_price"], encoder.book.table
    )
    run_folder = RunFolder.dated(spark, output_dir, "catalogue_matrix", run_date)
    priced_df = materialize(
        run_folder.write_matrix("matrix", matrix_layout, encoder.transform(features_df))
    ).dropna(subset="log_price")
    # Aggregate only the non-zero entries; statistics for rows without a feature are derived from the totals.
    row_count, log_price_sum = priced_df.agg(count("*"), F.sum("log_price")).first()
    grouped_by_slot = priced_df.select(
        explode("slots").alias("slot"), "log_price"
    ).groupBy("slot")
    slot_stats_df = grouped_by_slot.agg(
        count("*").alias("ones"), F.sum("log_price").alias("total")
    )
    feature_stats_df = encoder.book.table.join(slot_stats_df, "slot", "left").fillna(
        0, ["ones", "total"]
    )
    return feature_stats_df.selectExpr(
        "feature",
        "ones",
        f"{row_count}L - ones AS zeros",
        "try_divide(total, ones) AS mean_log_price_with",
        f"try_divide({double(log_price_sum)} - total, {row_count}L - ones) AS mean_log_price_without",
    )
