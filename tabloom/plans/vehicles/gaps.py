"""Imputation of missing numeric values in vehicle listings, with uncertainty estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.features.bayesian_imputing import BayesianImputer
from tabloom.operators.reshape import log1p_columns
from tabloom.plans import job
from tabloom.plans.vehicles.listings import POOLED_KEY, clean_features
from tabloom.plans.vehicles.search import NUMBERS
from tabloom.session import materialize, spread
from tabloom.sources.tables import read_train_and_test


@job
def vehicle_imputation_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with ten iterations of Bayesian ridge regression and report their uncertainty.

    ``filled_std`` includes both the residual noise and the uncertainty in the regression coefficients.
    """
    cleaned_df = clean_features(
        spread(read_train_and_test(spark, data_dir, "vehicles"))
    )
    numeric_df = materialize(
        log1p_columns(cleaned_df, ["milage", "engine_hp"], "log_").select(
            *POOLED_KEY, *NUMBERS
        )
    )
    return (
        BayesianImputer(NUMBERS)
        .fit(numeric_df.where("origin = 'train'"))
        .filled_cells(numeric_df, POOLED_KEY)
    )
