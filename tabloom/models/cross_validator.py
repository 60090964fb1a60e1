"""Cross-validation of any estimator over a parameter grid with Spark's ``CrossValidator`` and multiple scorers."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from tabloom.models.scorers import Scorer
from tabloom.session import (
    CONCURRENT_JOBS,
    collect_bounded,
    run_concurrently,
    create_local_dataframe,
)

MAX_FOLDS = 1000

REPORT_SCHEMA = "scorer string, setting int, fold int, score double, mean_score double, std_score double, is_best boolean"


class CrossValidationResult(NamedTuple):
    """A report row per scorer, setting and fold, and the Spark model refitted with the first scorer's best setting."""

    report: DataFrame
    model: CrossValidatorModel | None


def _evaluate_model(
    model: Model, held_out: DataFrame, scorers: Mapping[str, Evaluator]
) -> dict[str, float | None]:
    predictions_df = model.transform(held_out)
    agg_exprs = {
        name: scorer.aggregate()
        for name, scorer in scorers.items()
        if isinstance(scorer, Scorer)
    }
    scores = (
        dict(zip(agg_exprs, predictions_df.agg(*agg_exprs.values()).first()))
        if agg_exprs
        else {}
    )
    scores |= {
        name: scorer.evaluate(predictions_df)
        for name, scorer in scorers.items()
        if name not in agg_exprs
    }
    return {
        name: None if score is None or math.isnan(score) else score
        for name, score in scores.items()
    }


def _report_rows(
    scores_by_setting: Sequence[Mapping[int, float | None]], greater_is_better: bool
) -> Iterator[tuple]:
    """Yield the report rows for one scorer, given its scores by setting and fold."""
    valid_scores = [
        [score for score in scores.values() if score is not None]
        for scores in scores_by_setting
    ]
    means = {
        setting: fmean(scores) for setting, scores in enumerate(valid_scores) if scores
    }
    best_setting = (max if greater_is_better else min)(
        means, key=means.get, default=None
    )
    for setting, scores in enumerate(scores_by_setting):
        std = float(np.std(valid_scores[setting])) if valid_scores[setting] else None
        yield from (
            (setting, *entry, means.get(setting), std, setting == best_setting)
            for entry in scores.items()
        )


def cross_validate(
    estimator: Estimator,
    param_maps: Sequence[Mapping[Param, object]],
    df: DataFrame,
    scorers: Mapping[str, Evaluator],
    fold_col: str = "fold",
    parallelism: int = CONCURRENT_JOBS,
) -> CrossValidationResult:
    """Fit and score every parameter setting with each fold held out in turn. Pipelines are refitted for each fold.

    The folds are the distinct values of the integer column ``fold_col``; rows where it is null are dropped. The report
    indexes settings from 0, gives the unweighted mean and population standard deviation of each one's non-null scores,
    and flags the best mean per scorer (the first on a tie). A single fold leaves no training data, so scores are null.
    """
    spark = df.sparkSession
    valid_df = df.dropna(subset=fold_col)
    folds = sorted(
        fold_id
        for (fold_id,) in collect_bounded(
            valid_df.select(fold_col).distinct(), MAX_FOLDS, "folds"
        )
    )
    model, scores = None, {}
    if len(folds) > 1:
        # CrossValidator requires contiguous fold numbers starting at 0.
        indexed_df = valid_df.withColumn(
            "_fold", (array_position(lit(folds), col(fold_col)) - 1).cast("int")
        )
        model = CrossValidator(
            estimator=estimator,
            estimatorParamMaps=list(param_maps),
            evaluator=next(iter(scorers.values())),
            numFolds=len(folds),
            foldCol="_fold",
            parallelism=parallelism,
            collectSubModels=True,
        ).fit(indexed_df)
        tasks = {
            (fold_id, setting): partial(
                _evaluate_model,
                sub_model,
                valid_df.where(col(fold_col) == fold_id),
                scorers,
            )
            for fold_id, fold_models in zip(folds, model.subModels)
            for setting, sub_model in enumerate(fold_models)
        }
        scores = dict(zip(tasks, run_concurrently(spark, tasks.values())))
    report_rows = []
    for name, scorer in scorers.items():
        scores_by_setting = [
            {fold_id: scores.get((fold_id, i), {}).get(name) for fold_id in folds}
            for i in range(len(param_maps))
        ]
        report_rows += [
            (name, *row)
            for row in _report_rows(scores_by_setting, scorer.isLargerBetter())
        ]
    return CrossValidationResult(
        create_local_dataframe(spark, report_rows, REPORT_SCHEMA), model
    )
