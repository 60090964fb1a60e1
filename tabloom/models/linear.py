"""Regularised least-squares regression (ridge and lasso)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, count, expr, get, stddev_pop, transform

from tabloom.features.base import (
    FEATURES,
    PREDICTION,
    FeatureAssembler,
    Fitted,
    Learner,
    to_per_fit_list,
    fit_id_column,
    per_fit_lookup_sql,
)
from tabloom.functions.numeric import dot
from tabloom.functions.sparse import to_sparse_struct, is_vector_column
from tabloom.functions.sql_text import quoted
from tabloom.operators.moments import compute_gram_matrices, solve_lasso, solve_ridge


@dataclass(eq=False)
class LinearModel(Fitted):
    """Linear model storing, for each fit, an intercept followed by one weight per feature.

    Scoring is a plain column expression, so it supports streaming DataFrames.
    """

    coefficients: list[list[float | None]]
    by: str | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        fit_coefficients = expr(per_fit_lookup_sql(self.coefficients, self.by))
        if not is_vector_column(df, FEATURES):
            return df.withColumn(
                PREDICTION, dot(array_prepend(FEATURES, 1.0), fit_coefficients)
            )
        sparse_features = to_sparse_struct(df, FEATURES)
        weights = transform(
            sparse_features["indices"], lambda index: get(fit_coefficients, index + 1)
        )
        return df.withColumn(
            PREDICTION,
            get(fit_coefficients, 0) + dot(sparse_features["values"], weights),
        )


@dataclass(eq=False)
class Ridge(Learner):
    """Closed-form ridge regression, minimising the sum of squared errors plus ``penalty`` times the squared L2 norm.

    Intended for up to a few dozen non-null ``columns``. All folds are fitted from a single aggregation.
    """

    label: str
    columns: Sequence[str]
    penalty: float = 1.0
    weight: str | None = None
    by: str | None = None

    def _fit(self, df: DataFrame) -> PipelineModel:
        labelled_df = df.dropna(subset=self.label).select("*", fit_id_column(self.by))
        gram_matrices = compute_gram_matrices(
            labelled_df,
            [quoted(name) for name in (*self.columns, self.label)],
            ["_fit"],
            self.weight,
        )
        coefficients = {
            fit_id: self._solve(matrix).tolist()
            for (fit_id,), matrix in gram_matrices.items()
        }
        return PipelineModel(
            [
                FeatureAssembler(self.columns),
                LinearModel(to_per_fit_list(coefficients, [None]), self.by),
            ]
        )

    def _solve(self, gram_matrix: np.ndarray) -> np.ndarray:
        return solve_ridge(gram_matrix, self.penalty)


@dataclass(eq=False)
class Lasso(Ridge):
    """Like ``Ridge``, but minimises half the mean squared error plus ``penalty`` times the L1 norm of the weights."""

    def _solve(self, gram_matrix: np.ndarray) -> np.ndarray:
        return solve_lasso(gram_matrix, self.penalty)


@dataclass(eq=False)
class SparseRegression(Learner):
    """MLlib-backed ridge or lasso regression for wide, sparse ``features``. The intercept is not penalised.

    Ridge uses the same objective as ``Ridge``. Lasso minimises half the mean squared error plus ``penalty`` times
    the L1 norm of the weights.
    """

    label: str
    penalty: float
    lasso: bool = False

    def _fit(self, df: DataFrame) -> LinearModel:
        num_rows, label_std, label_min, label_max = df.agg(
            *(f(self.label) for f in (count, stddev_pop, F.min, F.max))
        ).first()
        if label_min == label_max:
            first_row = df.select(FEATURES).first()
            return LinearModel(
                [[label_min, *[0.0] * (len(first_row[0]) if first_row else 0)]]
            )
        # Rescale the penalty: MLlib averages the loss and divides the L2 penalty by the label's standard deviation.
        reg_param = self.penalty if self.lasso else self.penalty * label_std / num_rows
        model = LinearRegression(
            labelCol=self.label,
            regParam=reg_param,
            elasticNetParam=float(self.lasso),
            standardization=False,
            tol=1e-12,
            maxIter=1000,
        ).fit(df.select(FEATURES, self.label))
        return LinearModel([[model.intercept, *model.coefficients.toArray().tolist()]])
