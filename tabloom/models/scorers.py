"""Metrics wrapped as MLlib evaluators, so that Spark's tuning tools can use them for model selection."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.sql import Column, DataFrame


class Scorer(Evaluator, HasLabelCol, HasPredictionCol):
    """An evaluator defined by an aggregate metric and whether greater values are better.

    ``metric_fn`` takes the label and prediction column names and returns an aggregate column, like the functions in
    ``operators.metrics``. If the aggregate is null, for example on empty input, the score is NaN.
    """

    def __init__(
        self,
        metric_fn: Callable[[str, str], Column],
        greater_is_better: bool,
        label_col: str = "label",
        prediction_col: str = "prediction",
    ):
        super().__init__()
        self.measure = metric_fn
        self.greater_is_better = greater_is_better
        self._set(labelCol=label_col, predictionCol=prediction_col)

    def aggregate(self) -> Column:
        """Return the metric as an aggregate column, so that several scorers can be evaluated in one pass."""
        return self.measure(self.getLabelCol(), self.getPredictionCol()).cast("double")

    def _evaluate(self, dataset: DataFrame) -> float:
        score = dataset.agg(self.aggregate()).first()[0]
        return math.nan if score is None else score

    def isLargerBetter(self) -> bool:
        return self.greater_is_better
