"""Cross-validation by row replication: each row is repeated per fit that uses it, and stages are fitted ``by=FIT``.

This trains the encoders, scalers and models of all folds together, each on its own fold's training rows only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, singledispatch

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    col,
    explode,
    isnull,
    lit,
    when,
)

from tabloom.features.base import PREDICTION
from tabloom.operators.reshape import union_tagged
from tabloom.session import run_concurrently, materialize

FIT = "fit"


@dataclass(frozen=True)
class Folds:
    """K-fold split with ``count`` folds in each of ``columns``. Multiple columns give repeated cross-validation.

    Rows with a null fold belong to no fold: every fit uses them as training input and scores them as scoring input.
    """

    count: int = 5
    columns: Sequence[str] = ("fold",)

    @property
    def fits(self) -> int:
        """The number of fits."""
        return self.count * len(self.columns)

    def _holding_out(self) -> Column:
        return array(
            *(col(name) + index * self.count for index, name in enumerate(self.columns))
        )

    def training(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per fit that trains on it."""
        return df.withColumn(
            FIT, explode(array_except(lit(list(range(self.fits))), self._holding_out()))
        )

    def scoring(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per fit that holds it out, or once for every fit if its fold is null."""
        scoring_fit_ids = when(
            isnull(self.columns[0]), lit(list(range(self.fits)))
        ).otherwise(self._holding_out())
        return df.withColumn(FIT, explode(scoring_fit_ids))


@singledispatch
def score_folds(
    learner: Estimator, folds: Folds, training: DataFrame, scoring: DataFrame
) -> DataFrame:
    """Return one ``prediction`` per scoring row and fit that holds it out.

    Learner types can register a more efficient implementation.
    """
    return learner.fit(folds.training(training)).transform(folds.scoring(scoring))


def predict_out_of_fold(
    learner: Estimator,
    folds: Folds,
    training: DataFrame,
    scoring: DataFrame,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Fit ``learner`` per fold and return the mean out-of-fold ``prediction`` for each scoring row.

    ``keep_cols`` lists the columns to return, which must include the row key.
    """
    return (
        score_folds(learner, folds, training, scoring)
        .groupBy(*keep_cols)
        .agg(avg(PREDICTION).alias(PREDICTION))
    )


def fit_and_score(
    learners: Mapping[str, Estimator],
    training: DataFrame,
    scoring: DataFrame,
    keep_cols: Sequence[str],
) -> tuple[dict[str, Model], DataFrame]:
    """Fit learners concurrently and return the models and their materialised predictions, tagged by ``model_name``."""

    def fit_and_predict(learner: Estimator) -> tuple[Model, DataFrame]:
        model = learner.fit(training)
        return model, materialize(
            model.transform(scoring).select(*keep_cols, PREDICTION)
        )

    models, prediction_dfs = zip(
        *run_concurrently(
            training.sparkSession,
            [partial(fit_and_predict, learner) for learner in learners.values()],
        )
    )
    return dict(zip(learners, models)), union_tagged(
        dict(zip(learners, prediction_dfs)), "model_name"
    )
