"""Readers for all vehicle listing sources, and the two feature sets extracted from their free-text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower, replace

from tabloom.functions.numeric import calendar_year, floor_bucket
from tabloom.functions.text import (
    digits_to_integer,
    equals_flag,
    extract_number,
    extract_text,
    recode,
    replace_value,
)
from tabloom.operators.quantiles import upper_fence
from tabloom.operators.reshape import union_all, union_tagged
from tabloom.operators.splits import (
    SEED,
    deduplicate_with_weights,
    sample_exact,
    stratified_folds,
)
from tabloom.plans import job
from tabloom.session import spread
from tabloom.sources.tables import read_train_and_test, read_table

KEY = ["id"]
POOLED_KEY = ["origin", "id"]
HOLDOUT_FRACTION = 0.2
TRIAL_FRACTION = 0.2

# Training sample weight of each priced listing from the 'extra' source.
EXTRA_SOURCE_WEIGHT = 2

# Sellers use an en dash to mark a missing value. The placeholders below replace it and nulls.
DASH_PLACEHOLDER = "–"
UNKNOWN = "U"
NO_ENTRY = "no_entry"
FUEL_PLACEHOLDER = "not supported"

# Regexes for the transmission and engine columns. Numbers match only from their first digit and use possessive
# quantifiers to avoid backtracking, which keeps matching linear on long runs of digits. Lookbehind is slow, so each
# pattern checks its first character beforehand.
DIGITS_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+"
GEARBOX_PATTERN = r"(?=[AMam])\b(A/T|M/T|automatic|manual)\b"
GEARBOX_TYPES = {
    "a/t": "Automatic",
    "m/t": "Manual",
    "automatic": "Automatic",
    "manual": "Manual",
}
SPEEDS_PATTERN = rf"({DIGITS_PATTERN})\s*+-Speed"
LITRES_PATTERN = rf"({DIGITS_PATTERN}(?:\.[0-9]++)?+)\s*+L"
POWER_PATTERN = rf"({DIGITS_PATTERN}(?:\.[0-9]++)?+)\s*+HP"
INJECTION_PATTERN = r"(?=[GPT])\b(GDI|PDI|Turbo)\b"
CYLINDERS_PATTERN = rf"({DIGITS_PATTERN})\s*+Cyl"

# The stacking features allow no whitespace between a number and its unit.
STRICT_POWER_PATTERN = r"(?<![0-9])([0-9]++\.?+[0-9]*+)HP"
STRICT_LITRES_PATTERN = r"(?<![0-9])([0-9]++(?:\.[0-9]++)?+)L"

CLEAN_FEATURES = [
    "brand",
    "model",
    "model_year",
    "milage",
    "fuel_type",
    "ext_col",
    "int_col",
    "accident",
    "transmission_type",
    "transmission_speed",
    "displacement",
    "engine_hp",
    "engine_gdi",
    "engine_cylinders",
]
CLEAN_NUMERIC_FEATURES = ["model_year", "milage", "displacement", "engine_hp"]
CLEAN_CATEGORICAL_FEATURES = [
    name for name in CLEAN_FEATURES if name not in CLEAN_NUMERIC_FEATURES
]

TEXT_COLUMNS = [
    "brand",
    "model",
    "fuel_type",
    "engine",
    "transmission",
    "ext_col",
    "int_col",
    "accident",
]

# Columns treated as categorical, including two numeric ones. `mileage` is `milage` in hundreds.
CATEGORICAL_COLUMNS = [*TEXT_COLUMNS, "model_year", "mileage"]


def parse_amounts(listings: DataFrame) -> DataFrame:
    """Parse the 'extra' source's milage and price strings, such as '51,000 mi.' and '$10,300', as integers."""
    return listings.withColumns(
        {name: digits_to_integer(col(name)) for name in ("milage", "price")}
    )


def read_sources(spark: SparkSession, data_dir: str, *origins: str) -> DataFrame:
    """Union the given sources (any of 'train', 'test' and 'extra') under a common schema and add ``mileage``."""
    tables = {
        origin: read_table(spark, data_dir, f"vehicles_{origin}") for origin in origins
    }
    parsed_tables = {
        origin: parse_amounts(table) if origin == "extra" else table
        for origin, table in tables.items()
    }
    return union_tagged(parsed_tables).withColumn(
        "mileage", floor_bucket(col("milage"), 100)
    )


def with_engine_specs(listings: DataFrame) -> DataFrame:
    """Extract ``displacement`` and ``engine_hp`` from ``engine``, each defaulting to 0 if there is no match."""
    engine = col("engine")
    return listings.withColumns(
        {
            "displacement": extract_number(engine, LITRES_PATTERN, 0),
            "engine_hp": extract_number(engine, POWER_PATTERN, 0),
        }
    )


def clean_features(listings: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Replace missing values with placeholders and add the transmission and engine features.

    Transmission type matching is case-sensitive unless ``ignore_case`` is set, so by default 'automatic' matches
    but 'Automatic' maps to unknown.
    """
    engine, transmission = (
        replace(name, lit(DASH_PLACEHOLDER), lit(UNKNOWN))
        for name in ("engine", "transmission")
    )
    gearbox = lower(
        extract_text(
            transmission, f"(?i){GEARBOX_PATTERN}" if ignore_case else GEARBOX_PATTERN
        )
    )
    return with_engine_specs(
        listings.fillna(UNKNOWN, ["fuel_type", "accident"])
    ).withColumns(
        {
            "model_year": calendar_year(col("model_year")),
            "fuel_type": replace_value(
                col("fuel_type"), DASH_PLACEHOLDER, FUEL_PLACEHOLDER
            ),
            "transmission_type": coalesce(recode(gearbox, GEARBOX_TYPES), lit(UNKNOWN)),
            "transmission_speed": extract_text(transmission, SPEEDS_PATTERN, UNKNOWN),
            "engine_gdi": extract_text(engine, INJECTION_PATTERN, UNKNOWN),
            "engine_cylinders": extract_text(engine, CYLINDERS_PATTERN, UNKNOWN),
        }
    )


def stacking_features(
    listings: DataFrame, fill_value: str | None = NO_ENTRY
) -> DataFrame:
    """Encode ``clean_title`` as a flag and extract ``horsepower`` and ``displacement``, each -1 if absent.

    The raw text columns are kept. Nulls in ``fuel_type`` and ``accident`` are replaced with ``fill_value``.
    """
    engine = col("engine")
    return listings.withColumns(
        {
            "fuel_type": coalesce(
                replace_value(col("fuel_type"), DASH_PLACEHOLDER, FUEL_PLACEHOLDER),
                lit(fill_value),
            ),
            "accident": coalesce("accident", lit(fill_value)),
            "clean_title": equals_flag(col("clean_title"), "Yes"),
            "horsepower": extract_number(engine, STRICT_POWER_PATTERN, -1),
            "displacement": extract_number(engine, STRICT_LITRES_PATTERN, -1),
        }
    )


def add_sample_weights(listings: DataFrame) -> DataFrame:
    """Add the sample ``weight``. Rows from 'extra' are dropped if unpriced, then deduplicated and keyed by content."""
    extra_df = deduplicate_with_weights(
        listings.where("origin = 'extra' AND price IS NOT NULL"),
        "id",
        "weight",
        EXTRA_SOURCE_WEIGHT,
    )
    return union_all(
        [listings.where("origin != 'extra'").withColumn("weight", lit(1)), extra_df]
    )


def label_low_prices(
    listings: DataFrame, label_column: str = "price_is_low"
) -> DataFrame:
    """Add the ``upper_fence`` of all prices and a label: 1 below the fence, 0 at or above it, null for a null price."""
    fence = lit(upper_fence(listings, "price")).cast("double")
    return listings.withColumns(
        {"upper_fence": fence, label_column: (col("price") < fence).cast("int")}
    )


@job
def vehicle_clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the listings and extract transmission type and speeds, displacement, power, injection and cylinders."""
    listings = spread(read_train_and_test(spark, data_dir, "vehicles"))
    return clean_features(listings).select(*POOLED_KEY, *CLEAN_FEATURES, "price")


@job
def vehicle_pooled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train, test and extra listings and derive the same stacking features for all of them."""
    pooled_df = stacking_features(
        read_sources(spark, data_dir, "train", "test", "extra")
    )
    brand, model, *other_text_columns = TEXT_COLUMNS
    derived_columns = ["clean_title", "horsepower", "displacement"]
    return pooled_df.select(
        *POOLED_KEY,
        brand,
        model,
        "model_year",
        "milage",
        "mileage",
        *other_text_columns,
        *derived_columns,
        "price",
    )


@job
def vehicle_low_price_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each priced listing as an inlier (1) or a high outlier (0) using the upper IQR fence."""
    priced_df = read_sources(spark, data_dir, "train", "extra").dropna(subset="price")
    return label_low_prices(priced_df.select(*POOLED_KEY, "price"))


@job
def vehicle_trial_sample(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return a reproducible 20% sample of the training listings for quick trial runs."""
    return sample_exact(
        read_table(spark, data_dir, "vehicles_train"), KEY, TRIAL_FRACTION, seed
    )


@job
def vehicle_stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign the training listings to five shuffled folds, stratified by exact price."""
    prices = read_table(spark, data_dir, "vehicles_train").select("id", "price")
    return stratified_folds(prices, KEY, ["price"], folds=5, seed=seed)
