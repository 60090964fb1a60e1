"""Cross-validated hyperparameter tuning for a price regressor, with configurable scorers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabloom.features.base import (
    FEATURES,
    FeatureAssembler,
    DerivedColumnTransformer,
    Learner,
)
from tabloom.features.imputing import MeanImputer
from tabloom.models.cross_validator import cross_validate
from tabloom.models.linear import Lasso
from tabloom.models.scorers import Scorer
from tabloom.operators import metrics
from tabloom.plans import job
from tabloom.plans.vehicles.encodings import FOLD_BY_ID
from tabloom.plans.vehicles.scoring import (
    MODEL_FEATURES,
    MODEL_INPUTS,
    MODEL_NUMERIC_FEATURES,
)
from tabloom.session import materialize
from tabloom.sources.outputs import RunFolder
from tabloom.sources.tables import read_table

LASSO = Lasso("label", MODEL_FEATURES)
PARAM_GRID = {"penalty": (0.001, 0.01, 0.1, 1.0)}

SCORERS = {
    "exp1m_rmse": Scorer(metrics.original_scale_score, greater_is_better=True),
    "r2": Scorer(metrics.r_squared, greater_is_better=True),
    "mae": Scorer(metrics.mae, greater_is_better=False),
    "mse": Scorer(metrics.mse, greater_is_better=False),
}


@job
def vehicle_scorer_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regressor: Estimator = LASSO,
    grid: Mapping[str, Sequence] = PARAM_GRID,
    scorers: Mapping[str, Evaluator] = SCORERS,
    fold: str = FOLD_BY_ID,
) -> DataFrame:
    """Cross-validate a log price regressor over a parameter grid and write the best parameters for each scorer.

    ``regressor`` is any estimator that predicts ``label`` from ``features``. ``grid`` maps its parameter names to
    candidate values, and each name becomes a column of the result. Nulls are imputed within each fold. ``fold`` is
    a SQL expression that assigns each row to a fold.
    """
    priced_df = DerivedColumnTransformer(MODEL_INPUTS).transform(
        read_table(spark, data_dir, "vehicles_train").where("price > -1")
    )
    train_df = materialize(
        priced_df.selectExpr(
            "id", *MODEL_FEATURES, "log1p(price) AS label", f"int({fold}) AS fold"
        )
    )
    vector_assembler = VectorAssembler(inputCols=MODEL_FEATURES, outputCol=FEATURES)
    assembler = (
        FeatureAssembler(MODEL_FEATURES)
        if isinstance(regressor, Learner)
        else vector_assembler
    )
    grid_points = list(product(*grid.values()))
    param_maps = [
        dict(zip(map(regressor.getParam, grid), point)) for point in grid_points
    ]
    pipeline = Pipeline(
        stages=[MeanImputer(MODEL_NUMERIC_FEATURES), assembler, regressor]
    )
    report = cross_validate(pipeline, param_maps, train_df, scorers).report
    param_columns = [
        lit(list(values))[col("setting")].alias(name)
        for name, values in zip(grid, zip(*grid_points))
    ]
    scores = report.select("scorer", *param_columns, *report.columns[2:])
    best_params = (
        scores.where("is_best")
        .select("scorer", *grid, "mean_score", "std_score")
        .distinct()
    )
    RunFolder.stamped(spark, output_dir, "vehicle_cross_validation").write(
        "best_settings", best_params
    )
    return scores
