"""Filter the scraped catalogue to valid products and extract attributes from their text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    posexplode,
    regexp_extract,
    split,
    substring_index,
)

from tabloom.functions.text import (
    first_keyword,
    first_line,
    hex_channels,
    recode,
    strip,
)
from tabloom.operators.keywords import categorize
from tabloom.plans import job
from tabloom.sources.tables import read_table

# A product is valid if none of these columns is null.
PRODUCT_FIELDS = [
    "product_id",
    "product_name",
    "price",
    "colors",
    "main_cat_code",
    "details",
    "materials",
]

OTHER = "Other"

# Maps keywords in the shop section code to a gender. 'women' contains 'men', so it must be matched first.
GENDER_KEYWORDS = {"women": "Women", "ladies": "Women", "men": "Men"}

# Composition lines look like 'Shell:Cotton 80%, Wool 20%'. Whitespace next to a colon indicates free text instead.
COMPONENT_PATTERN = r"(?s)\A([^:]*+):(.*) ([0-9]{1,3}%)\z"
SPACED_COLON_PATTERN = r"(?U)\s:|:\s"


def filter_valid_products(catalogue: DataFrame) -> DataFrame:
    """Drop rows with null required fields, and unused columns, from a batch or streaming catalogue."""
    # Unlike dropna, these predicates are pushed down to the scan.
    not_null_predicate = " AND ".join(f"{name} IS NOT NULL" for name in PRODUCT_FIELDS)
    return catalogue.select("row_no", *PRODUCT_FIELDS).where(not_null_predicate)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid products from the catalogue table."""
    return filter_valid_products(read_table(spark, data_dir, "catalogue"))


def classify_products(products: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add ``category`` from the product name and ``gender`` from the shop section, both defaulting to 'Other'."""
    gender = recode(
        first_keyword(col("main_cat_code"), list(GENDER_KEYWORDS)), GENDER_KEYWORDS
    )
    categorized = categorize(products, "product_name", keywords, "category", OTHER)
    return categorized.withColumn("gender", coalesce(gender, lit(OTHER)))


def read_classified_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid products and add their category and gender."""
    return classify_products(
        read_products(spark, data_dir), read_table(spark, data_dir, "category_keywords")
    )


def components(products: DataFrame) -> DataFrame:
    """Explode ``materials`` into one row per composition line, with its component and main (first listed) material."""
    product_name = lower("product_name").alias("product_name")
    lines = products.select(
        "row_no",
        product_name,
        posexplode(split("materials", "\n")).alias("position", "line"),
    )
    component, material, percentage = (
        regexp_extract("head", COMPONENT_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        lines.where(
            col("line").contains(":") & ~col("line").rlike(SPACED_COLON_PATTERN)
        )
        .withColumn("head", strip(substring_index("line", ",", 1)))
        .where(col("head").rlike(COMPONENT_PATTERN))
        .select(
            "row_no",
            (col("position") + 1).alias("line_no"),
            "product_name",
            component.alias("component"),
            strip(material).alias("material"),
            percentage.alias("percentage"),
        )
    )


@job
def material_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product's multi-line materials text into rows of component, main material and percentage."""
    return components(read_products(spark, data_dir))


@job
def product_colors_and_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product's hex colour into RGB channels and use the first line of its details as the description."""
    return (
        read_products(spark, data_dir)
        .withColumns(
            {**hex_channels(col("colors")), "description": first_line(col("details"))}
        )
        .select("row_no", "product_id", "price", "red", "green", "blue", "description")
    )
