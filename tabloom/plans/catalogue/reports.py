"""Catalogue price reports by product name, category, shop section, colour and material."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
)

from tabloom.functions.text import hex_channels
from tabloom.operators.histograms import density_curves, histograms, pair_grid
from tabloom.operators.lookup import attach
from tabloom.operators.ordering import add_row_numbers, top_k
from tabloom.operators.profile import column_roles
from tabloom.operators.quantiles import box_stats, describe
from tabloom.operators.reshape import log1p_columns, union_tagged
from tabloom.plans import job
from tabloom.plans.catalogue.products import (
    OTHER,
    PRODUCT_FIELDS,
    components,
    read_classified_products,
    read_products,
)
from tabloom.session import materialize
from tabloom.sources.outputs import RunDate, RunFolder

PRICE_COLUMNS = ["price", "log_price"]


def _rank_descending(report: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
    """Rank rows by ``value_col`` descending, rounded to six decimals, breaking ties by ``tiebreak_col``."""
    ranked = add_row_numbers(report, [F.round(value_col, 6).desc(), tiebreak_col])
    return ranked.withColumn("place", col("place").cast("int"))


def category_prices(products: DataFrame) -> DataFrame:
    """Compute price statistics per category of classified products, ranked by median price."""
    mean_log_price = expr(
        "sum(n * log1p(value)) / sum(IF(value > -1, n, NULL)) AS mean_log_price"
    )
    price_exprs = (f"{stat} AS {stat}_price" for stat in ("mean", "median", "std"))
    stats = describe(products, ["category"], "price", [mean_log_price])
    report = stats.selectExpr(
        "category", "n AS products", *price_exprs, "mean_log_price"
    )
    return _rank_descending(report, "median_price", "category")


def category_box_stats(products: DataFrame) -> DataFrame:
    """Compute price box plot statistics per category of classified products, for 'All' and each known gender."""
    genders = array_remove(array(lit("All"), "gender"), OTHER)
    prices_by_gender = products.select("category", "gender", "price").withColumn(
        "gender", explode(genders)
    )
    return box_stats(
        prices_by_gender, ["category", "gender"], "price"
    ).withColumnRenamed("n", "products")


def color_premiums(products: DataFrame) -> DataFrame:
    """Compare each colour's prices with those of its peers: products with the same name in any other colour.

    Peer totals are the per-name totals minus the colour's own, which avoids a pairwise self-join on frequent names.
    """
    channels = hex_channels(col("colors"))
    colored = products.withColumns(
        {**channels, "product_name": lower("product_name")}
    ).dropna(subset=list(channels))
    agg_exprs = expr("count(*) AS n"), expr("sum(price) AS own")
    variants = materialize(colored.groupBy("product_name", *channels).agg(*agg_exprs))
    name_totals = variants.groupBy("product_name").agg(
        expr("sum(n) AS namesakes"), expr("sum(own) AS total")
    )
    return (
        attach(variants, name_totals, ["product_name"])
        .withColumn("peer", expr("try_divide(total - own, namesakes - n)"))
        .withColumn("compared", expr("IF(peer IS NULL, 0, n)"))
        .groupBy(*channels)
        .agg(
            expr("sum(n) AS products"),
            expr("sum(own) / sum(n) AS mean_price"),
            expr("sum(compared) AS compared"),
            expr(
                "try_divide(sum(own) FILTER (WHERE compared > 0), sum(compared)) AS own_price"
            ),
            expr("try_divide(sum(n * peer), sum(compared)) AS peer_price"),
        )
        .withColumn(
            "price_ratio", expr("IF(peer_price > 0, own_price / peer_price, NULL)")
        )
    )


def material_prices(products: DataFrame) -> DataFrame:
    """Compute the mean price per material, pairing each component with every product of the same name.

    A many-to-many join would grow quadratically for frequent names, so both sides are pre-aggregated by name.
    """
    name_totals = products.groupBy(lower("product_name").alias("product_name")).agg(
        count("*").alias("products"), F.sum("price").alias("prices")
    )
    material_counts = (
        components(products)
        .groupBy("product_name", "material")
        .agg(count("*").alias("n"))
    )
    report = (
        attach(material_counts, name_totals, ["product_name"])
        .groupBy("material")
        .agg(
            expr("sum(n) AS components"),
            expr("sum(n * products) AS pairs"),
            expr("sum(n * prices) / sum(n * products) AS mean_price"),
        )
    )
    return _rank_descending(report, "mean_price", "material")


def top_names(products: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` product names by frequency and the top ``k`` by mean price."""
    name_stats = products.groupBy("product_name").agg(
        count("*").alias("products"), avg("price").alias("mean_price")
    )
    sort_orders = {
        "commonest": desc("products"),
        "dearest": F.round("mean_price", 6).desc(),
    }
    rankings = {
        ranking: top_k(name_stats, [order, "product_name"], k)
        for ranking, order in sort_orders.items()
    }
    return union_tagged(rankings, "ranking").select(
        "ranking", "place", "product_name", "products", "mean_price"
    )


def price_histograms(products: DataFrame) -> DataFrame:
    """Compute histograms of price and log price."""
    return histograms(
        log1p_columns(products, ["price"], "log_"), PRICE_COLUMNS
    ).withColumnRenamed("n", "products")


def color_prices(products: DataFrame) -> DataFrame:
    """Compute a 2D histogram of each colour channel against price."""
    channels = hex_channels(col("colors"))
    grid = pair_grid(
        products.withColumns(channels),
        [*channels, "price"],
        [(name, "price") for name in channels],
    )
    return grid.withColumnRenamed("n", "products")


@job
def catalogue_price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of price and log price, showing how the log transform reduces the skew."""
    return price_histograms(read_products(spark, data_dir))


@job
def catalogue_price_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint distribution of price with each RGB channel, to show whether price varies with colour."""
    return color_prices(read_products(spark, data_dir))


@job
def category_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize products by keyword and rank the categories by median price."""
    return category_prices(read_classified_products(spark, data_dir))


@job
def category_gender_price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price distributions per category, overall and between the men's and women's sections."""
    return category_box_stats(read_classified_products(spark, data_dir))


@job
def color_premium_within_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each colour's price premium, controlling for product mix by comparing within each product name."""
    return color_premiums(read_products(spark, data_dir))


@job
def price_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank materials by mean product price, matching materials to products by product name."""
    return material_prices(read_products(spark, data_dir))


@job
def catalogue_explore_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
) -> DataFrame:
    """Write all exploratory catalogue reports and return the most frequent and most expensive product names."""
    products = read_classified_products(spark, data_dir)
    reports = {
        "category_price_profile": lambda: category_prices(products),
        "category_gender_price_boxes": lambda: category_box_stats(products),
        "price_by_material": lambda: material_prices(products),
        "column_roles": lambda: column_roles(products.select(*PRODUCT_FIELDS)),
        "catalogue_price_histograms": lambda: price_histograms(products),
        "price_densities": lambda: density_curves(
            log1p_columns(products, ["price"], "log_"), PRICE_COLUMNS
        ),
        "catalogue_price_by_color": lambda: color_prices(products),
        "top_names": lambda: top_names(products),
    }
    return RunFolder.dated(
        spark, output_dir, "catalogue_explore", run_date
    ).write_reports(reports)["top_names"]
