"""Standardisation and principal component analysis (PCA) for numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tabloom.features.base import (
    Fitted,
    Learner,
    to_per_fit_list,
    fit_id_column,
    per_fit_lookup_sql,
)
from tabloom.functions.sql_text import double, quoted
from tabloom.operators.moments import centre_gram_matrix, compute_gram_matrices


@dataclass(eq=False)
class Standardizer(Learner):
    """Replaces each column with its z-score, (x - mean) / standard deviation.

    ``sample`` selects the sample rather than the population standard deviation. Constant columns are divided by 1, or
    set to 0 with ``zero_constants``. Nulls are preserved, or set to 0 with ``zero_nulls``.
    """

    columns: Sequence[str]
    sample: bool = False
    zero_constants: bool = False
    zero_nulls: bool = False
    by: str | None = None

    def _fit(self, df: DataFrame) -> StandardizerModel:
        stddev_fn = "stddev_samp" if self.sample else "stddev_pop"
        fallback_scale = double(math.inf if self.zero_constants else 1)
        stat_exprs = [
            expr(
                f"array(avg({x}), IF(min({x}) < max({x}), {stddev_fn}({x}), {fallback_scale}))"
            )
            for x in (f"double({quoted(name)})" for name in self.columns)
        ]
        stats_by_fit = {
            fit_id: stats
            for fit_id, *stats in df.groupBy(fit_id_column(self.by))
            .agg(*stat_exprs)
            .collect()
        }
        fit_stats = to_per_fit_list(stats_by_fit, [[None, 1.0]] * len(self.columns))
        means, scales = (
            {
                name: [stats[i][k] for stats in fit_stats]
                for i, name in enumerate(self.columns)
            }
            for k in (0, 1)
        )
        return StandardizerModel(means, scales, self.zero_nulls, self.by)


@dataclass(eq=False)
class StandardizerModel(Fitted):
    """Stores each column's mean and scale per fit."""

    means: dict[str, list[float | None]]
    scales: dict[str, list[float]]
    zero_nulls: bool
    by: str | None

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self._scaled(name) for name in self.means})

    def _scaled(self, name: str) -> Column:
        mean = per_fit_lookup_sql(self.means[name], self.by)
        scale = per_fit_lookup_sql(self.scales[name], self.by)
        scaled = f"(double({quoted(name)}) - {mean}) / {scale}"
        return expr(f"coalesce({scaled}, 0D)" if self.zero_nulls else scaled)

    def restore(self, name: str, scaled: Column) -> Column:
        """Inverse-transform a standardised value to the original scale of column ``name``."""
        return scaled * expr(per_fit_lookup_sql(self.scales[name], self.by)) + expr(
            per_fit_lookup_sql(self.means[name], self.by)
        )


@dataclass(eq=False)
class PrincipalComponents(Learner):
    """Adds ``pc1``, ``pc2``, ... by projecting the centred columns, which must be non-null, onto their principal axes.

    Each component's sign is chosen so that its largest-magnitude loading is positive, making the result deterministic.
    """

    columns: Sequence[str]
    components: int = 2

    def _fit(self, df: DataFrame) -> PrincipalComponentsModel:
        gram = compute_gram_matrices(df, [quoted(name) for name in self.columns]).get(
            (), np.eye(len(self.columns) + 1)
        )
        means, scatter = centre_gram_matrix(gram)
        directions = np.linalg.eigh(scatter).eigenvectors.T[::-1][: self.components]
        signs = np.sign(
            [direction[np.abs(direction).argmax()] for direction in directions]
        )
        return PrincipalComponentsModel(
            self.columns, means, directions * signs[:, None]
        )


@dataclass(eq=False)
class PrincipalComponentsModel(Fitted):
    """Stores the column means and one unit vector per principal component."""

    columns: Sequence[str]
    means: np.ndarray
    directions: np.ndarray

    def _transform(self, df: DataFrame) -> DataFrame:
        centred = [
            f"({quoted(name)} - {double(mean)})"
            for name, mean in zip(self.columns, self.means)
        ]
        scores = (
            " + ".join(f"{x} * {double(w)}" for x, w in zip(centred, direction))
            for direction in self.directions
        )
        return df.selectExpr(
            "*", *(f"{score} AS pc{i}" for i, score in enumerate(scores, 1))
        )
