"""Readers and row-level feature engineering for the passenger dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabloom.features.base import FeatureAssembler
from tabloom.features.scaling import Standardizer
from tabloom.functions.numeric import row_sum
from tabloom.functions.text import cast_matching, split_field
from tabloom.operators.reshape import log1p_columns
from tabloom.plans import job
from tabloom.sources.schemas import SPEND_COLUMNS
from tabloom.sources.tables import read_train_and_test, read_table

KEY = ["passenger_id"]
POOLED_KEY = ["origin", "passenger_id"]
LABEL = "transported"
HOLDOUT_FRACTION = 0.2

NUMERIC_COLUMNS = ["age", *SPEND_COLUMNS]
CORE_FEATURES = [*NUMERIC_COLUMNS, "cryo_sleep"]
CATEGORICAL_COLUMNS = ["home_planet", "cryo_sleep", "destination", "deck", "deck_side"]

# Long-tailed numeric columns, which are log-transformed for modelling.
SKEWED_COLUMNS = [*SPEND_COLUMNS, "total_spend", "member_no", "deck_num"]
LOG_FEATURES = [f"log_{name}" for name in SKEWED_COLUMNS]


def split_id_and_cabin(passengers: DataFrame) -> DataFrame:
    """Parse ``member_no`` from an id like '0013_02', and ``deck``, ``deck_num`` and ``deck_side`` from 'F/12/S'."""
    cabin = col("cabin")
    return passengers.withColumns(
        {
            "member_no": cast_matching(
                split_field(col("passenger_id"), "_", 1), "[0-9]{1,9}", "int"
            ),
            "deck": split_field(cabin, "/", 0),
            "deck_num": cast_matching(split_field(cabin, "/", 1), "[0-9]+", "double"),
            "deck_side": split_field(cabin, "/", 2),
        }
    )


def derive_features(passengers: DataFrame) -> DataFrame:
    """Add the parsed id and cabin fields, ``total_spend``, and a ``log_`` column for each skewed column."""
    return log1p_columns(
        split_id_and_cabin(passengers).withColumn(
            "total_spend", row_sum(SPEND_COLUMNS)
        ),
        SKEWED_COLUMNS,
        "log_",
    )


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training and test passengers, tagged by ``origin``, and add the derived features."""
    return derive_features(read_train_and_test(spark, data_dir, "passengers"))


def read_labelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the training passengers, with the same columns as ``read_passengers``."""
    return derive_features(
        read_table(spark, data_dir, "passengers_train").withColumn(
            "origin", lit("train")
        )
    )


def scale_core_features(passengers: DataFrame) -> DataFrame:
    """Standardise age, log spend and ``cryo_sleep``, and assemble them into ``features``.

    The scaler is fitted on the training rows only. Nulls become 0.
    """
    log_df = log1p_columns(passengers, SPEND_COLUMNS)
    scaler = Standardizer(CORE_FEATURES, zero_constants=True, zero_nulls=True).fit(
        log_df.where("origin = 'train'")
    )
    return FeatureAssembler(CORE_FEATURES).transform(scaler.transform(log_df))


@job
def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive member number, cabin fields, total spend and log features without dropping rows or imputing nulls."""
    unscaled_columns = [
        "member_no",
        "home_planet",
        "cryo_sleep",
        "destination",
        "deck",
        "deck_num",
        "deck_side",
        "age",
        "total_spend",
    ]
    return read_passengers(spark, data_dir).select(
        *POOLED_KEY, *unscaled_columns, *LOG_FEATURES, LABEL
    )
