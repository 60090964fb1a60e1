"""Adapters exposing MLlib tree ensembles, linear classifiers and factorisation machines as library estimators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    ProbabilisticClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, transform, when, xxhash64

from tabloom.features.base import FEATURES, PREDICTION, Fitted, Learner, fit_id_column
from tabloom.features.encoding import OneHotIndexer, OneHotAssembler
from tabloom.features.scaling import Standardizer, StandardizerModel
from tabloom.functions.sparse import is_vector_column
from tabloom.models.factorisation import FactorisationMachines
from tabloom.operators.splits import SEED, repeatable_layout
from tabloom.session import run_concurrently, materialize

# Builds an MLlib estimator from the number of training rows and a seed.
EstimatorFactory = Callable[[int, int], Estimator]

# Limits model size, because all coefficients of a factorisation machine are sent to the tasks at every step.
MAX_COEFFICIENTS = 16_000_000

# Fill value for null features in tree models, chosen to sort below every real value.
MISSING_SENTINEL = -1e30

# Tells MLlib that the label is binary, even if the training data contains only one class.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def random_forest(
    num_trees: int,
    depth: int,
    features_per_split: str = "all",
    bootstrap: bool = True,
    min_leaf_rows: int = 1,
) -> EstimatorFactory:
    """Return a factory for random forest regressors.

    With a 0/1 label, the splits match those of Gini impurity and the prediction is the positive-class fraction.
    """
    return lambda num_rows, seed: RandomForestRegressor(
        numTrees=num_trees,
        maxDepth=depth,
        featureSubsetStrategy=features_per_split,
        bootstrap=bootstrap,
        minInstancesPerNode=min_leaf_rows,
        seed=seed,
    )


def gradient_boosting(
    rounds: int,
    depth: int,
    learning_rate: float = 0.1,
    classify: bool = False,
    min_leaf_rows: int = 1,
    bins: int = 32,
    feature_share: float = 1.0,
) -> EstimatorFactory:
    """Return a factory for gradient-boosted trees using squared error, or log loss if ``classify`` is set.

    Each round runs one Spark job per tree level. Each split considers a random ``feature_share`` of the features.
    """
    # For regression MLlib fits twice the residual, so halve the step size to get the conventional learning rate.
    estimator_cls, step_size = (
        (GBTClassifier, learning_rate)
        if classify
        else (GBTRegressor, learning_rate / 2)
    )
    return lambda num_rows, seed: estimator_cls(
        maxIter=rounds,
        maxDepth=depth,
        stepSize=step_size,
        minInstancesPerNode=min_leaf_rows,
        maxBins=bins,
        featureSubsetStrategy="all" if feature_share == 1 else str(feature_share),
        seed=seed,
    )


def linear_svc(cost: float, tolerance: float = 1e-3) -> EstimatorFactory:
    """Return a factory for linear SVMs that predict the margin.

    The objective is half the squared L2 norm of the weights plus ``cost`` times the total hinge loss.
    """
    return lambda num_rows, seed: LinearSVC(
        regParam=1 / (cost * num_rows),
        standardization=False,
        tol=tolerance,
        maxIter=1000,
    )


def logistic_regression(
    penalty: float = 1.0, tolerance: float = 1e-14
) -> EstimatorFactory:
    """Return a factory for L2-regularised logistic regression.

    The objective is the total log loss plus half ``penalty`` times the squared L2 norm of the weights.
    """
    return lambda num_rows, seed: LogisticRegression(
        regParam=penalty / num_rows, standardization=False, tol=tolerance, maxIter=500
    )


def feature_vector(df: DataFrame, fill_value: float | None) -> Column:
    """Return ``features`` as an MLlib vector, replacing null array elements with ``fill_value``."""
    if is_vector_column(df, FEATURES):
        return col(FEATURES)
    filled = transform(FEATURES, lambda value: coalesce(value, lit(fill_value)))
    return array_to_vector(col(FEATURES) if fill_value is None else filled)


@dataclass(eq=False)
class MLlibEstimator(Learner):
    """Concurrently trains an ensemble of ``bags`` MLlib models per fit, each with a different seed.

    ``features`` is a vector, or an array whose nulls are replaced with ``missing``.
    """

    recipe: EstimatorFactory
    label: str
    keys: Sequence[str]
    bags: int = 1
    seed: int = SEED
    missing: float | None = None
    by: str | None = None

    def _fit(self, df: DataFrame) -> MLlibModel:
        columns = feature_vector(df, self.missing).alias(FEATURES), col(
            self.label
        ).cast("double").alias("label")
        train_df = df.dropna(subset=self.label).select(
            xxhash64(*self.keys).alias("key"), fit_id_column(self.by), *columns
        )
        row_counts = dict(sorted(train_df.groupBy("_fit").count().collect()))
        tasks = [
            partial(self._fit_bags, train_df.where(col("_fit") == fit_id), num_rows)
            for fit_id, num_rows in row_counts.items()
        ]
        return MLlibModel(
            dict(zip(row_counts, run_concurrently(df.sparkSession, tasks))),
            self.missing,
            self.by,
        )

    def _fit_bags(self, train_df: DataFrame, num_rows: int) -> list[Model]:
        estimators = [
            self.recipe(num_rows, self.seed + bag) for bag in range(self.bags)
        ]
        with repeatable_layout(
            train_df, ["key"], train_df.drop("key", "_fit").columns, num_rows
        ) as partitioned_df:
            if isinstance(estimators[0], LinearSVC):
                partitioned_df = partitioned_df.withMetadata(
                    "label", BINARY_LABEL_METADATA
                )
            return run_concurrently(
                train_df.sparkSession,
                [partial(estimator.fit, partitioned_df) for estimator in estimators],
            )


def _with_score(df: DataFrame, model: Model, output_col: str) -> DataFrame:
    param_map = {model.featuresCol: "_vector", model.predictionCol: "_score"}
    score = col("_score")
    if isinstance(model, ProbabilisticClassificationModel):
        param_map |= {
            model.predictionCol: "",
            model.rawPredictionCol: "",
            model.probabilityCol: "_score",
        }
        score = coalesce(get(vector_to_array(score), 1), lit(0.0))
    elif isinstance(model, LinearSVCModel):
        param_map |= {model.predictionCol: "", model.rawPredictionCol: "_score"}
        score = get(vector_to_array(score), 1)
    return model.transform(df, param_map).withColumn(output_col, score).drop("_score")


@dataclass(eq=False)
class MLlibModel(Fitted):
    """An ensemble of MLlib models per fit, whose outputs are averaged into ``prediction``.

    Classifiers output the margin or the positive-class probability. The input is scanned once regardless of the
    number of fits. Rows whose fit had no training data get a null prediction.
    """

    models: dict[int, list[Model]]
    missing: float | None
    by: str | None

    def _transform(self, df: DataFrame) -> DataFrame:
        if not self.models:
            return df.withColumn(PREDICTION, lit(None).cast("double"))
        scored_df = df.withColumn("_vector", feature_vector(df, self.missing))
        temp_cols = ["_vector"]
        fit_predictions = []
        for fit_id, ensemble in self.models.items():
            score_cols = [f"_score_{fit_id}_{bag}" for bag in range(len(ensemble))]
            for model, score_col in zip(ensemble, score_cols):
                scored_df = _with_score(scored_df, model, score_col)
            temp_cols += score_cols
            # Each score is referenced once, so the optimiser inlines it and evaluates it only for this fit's rows.
            fit_predictions.append(
                when(
                    fit_id_column(self.by) == fit_id,
                    sum(map(col, score_cols)) / len(ensemble),
                )
            )
        return scored_df.withColumn(PREDICTION, coalesce(*fit_predictions)).drop(
            *temp_cols
        )

    @property
    def importances(self) -> np.ndarray:
        """Impurity-based feature importances averaged over all models. Applies to forests."""
        model_importances = [
            model.featureImportances.toArray()
            for ensemble in self.models.values()
            for model in ensemble
        ]
        return np.mean(model_importances, axis=0) if model_importances else np.zeros(0)


@dataclass(eq=False)
class InverseLabelScaler(Fitted):
    """Converts predictions of a standardised label back to the original scale."""

    scaler: StandardizerModel
    label: str

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            PREDICTION, self.scaler.restore(self.label, col(PREDICTION))
        )


@dataclass(eq=False)
class FactorizationMachineRegressor(Learner):
    """Factorisation machine regressor (Rendle, 2010), trained with ``steps`` full-batch gradient steps.

    Learns a latent vector for each categorical level and numeric feature, and sums their pairwise interactions.
    """

    label: str
    keys: Sequence[str]
    categorical: Sequence[str]
    numeric: Sequence[str] = ()
    vector_size: int = 4
    steps: int = 30
    rate: float = 0.04
    decay: float = 0.05
    bags: int = 1
    by: str | None = None

    def _fit(self, df: DataFrame) -> PipelineModel:
        stages = OneHotIndexer(self.categorical), Standardizer([self.label], by=self.by)
        indexer, scaler = run_concurrently(
            df.sparkSession, [partial(stage.fit, df) for stage in stages]
        )
        if indexer.width * (self.vector_size + 1) > MAX_COEFFICIENTS:
            raise ValueError(
                f"more than {MAX_COEFFICIENTS:,} coefficients; merge rare levels first"
            )
        assembler = OneHotAssembler(indexer, self.numeric)
        train_cols = [*self.keys, *filter(None, [self.by]), FEATURES, self.label]
        train_df = materialize(
            scaler.transform(assembler.transform(df)).select(*train_cols)
        )
        hyperparams = self.vector_size, self.steps, self.rate, self.decay, self.bags
        fm_model = FactorisationMachines(
            self.label, self.keys, *hyperparams, by=self.by
        ).fit(train_df)
        return PipelineModel(
            [assembler, fm_model, InverseLabelScaler(scaler, self.label)]
        )
