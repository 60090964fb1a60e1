"""Gradient boosting (Friedman 2001) over MLlib regression trees, with early stopping and a time budget.

MLlib's own booster has no time budget and stops at the first round without improvement. Here each round fits one
distributed MLlib tree to the residuals, so the deadline and the validation error can be checked after every tree.
Trees are stored as SQL expressions, so scoring is a single projection regardless of the number of trees.
"""

from __future__ import annotations

import math
import re
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, when, xxhash64

from tabloom.features.base import FEATURES, PREDICTION, Fitted, Learner, fit_id_column
from tabloom.models.mllib import MISSING_SENTINEL, feature_vector
from tabloom.operators.splits import SEED, draw, repeatable_layout
from tabloom.session import run_concurrently, materialize

VALIDATION_ONE_IN = 10

# Rounds between residual checkpoints. This bounds the number of trees that any round has to re-evaluate.
CHECKPOINT_INTERVAL = 5

SPLIT_PATTERN = re.compile(r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)")


@dataclass(eq=False)
class EarlyStoppingBoosting(Learner):
    """Fits up to ``rounds`` trees with squared-error loss. No new tree is started after ``seconds`` have elapsed.

    If ``patience`` is set, a tenth of the keys are held out for validation. Training stops after that many
    consecutive rounds without a lower validation error, and keeps the trees up to the best round. Unlabelled rows
    are dropped. ``features`` is an array, in which nulls sort below every other value.
    """

    label: str
    keys: Sequence[str]
    rounds: int = 100
    depth: int = 3
    rate: float = 0.1
    min_leaf_rows: int = 1
    patience: int | None = None
    seconds: float = math.inf
    seed: int = SEED
    by: str | None = None

    def _fit(self, df: DataFrame) -> BoostedTreesModel:
        deadline = time.monotonic() + self.seconds
        is_validation = lit(self.patience is not None) & (
            pmod(draw(self.keys, "watch", self.seed), VALIDATION_ONE_IN) == 0
        )
        labelled_df = df.dropna(subset=self.label).select(
            xxhash64(*self.keys).alias("key"),
            fit_id_column(self.by),
            FEATURES,
            col(self.label).cast("double").alias("label"),
            is_validation.alias("watched"),
        )
        agg_exprs = (
            "count(*) AS size",
            "count_if(watched) AS watched",
            "avg(label) AS mean",
        )
        fit_stats = sorted(
            labelled_df.groupBy("_fit").agg(*map(expr, agg_exprs)).collect()
        )
        tasks = [
            partial(
                self._grow,
                labelled_df.where(col("_fit") == stats["_fit"]),
                stats,
                deadline,
            )
            for stats in fit_stats
        ]
        ensembles = run_concurrently(df.sparkSession, tasks)
        return BoostedTreesModel(
            {
                stats["_fit"]: (stats.mean, trees)
                for stats, trees in zip(fit_stats, ensembles)
            },
            self.by,
        )

    def _grow(self, labelled_df: DataFrame, stats: Row, deadline: float) -> list[str]:
        if stats.watched == stats.size:
            return []
        learner = DecisionTreeRegressor(
            maxDepth=self.depth, minInstancesPerNode=self.min_leaf_rows, seed=self.seed
        )
        vector = feature_vector(labelled_df, MISSING_SENTINEL).alias(FEATURES)
        with repeatable_layout(
            labelled_df, ["key"], [FEATURES, "label", "watched"], stats.size
        ) as partitioned_df:
            checkpoint_df = residuals_df = _update_residuals(
                partitioned_df, [f"{stats.mean!r}D"]
            )
            trees, pending_trees, best_round, best_mse = (
                [],
                [],
                0,
                _validation_mse(residuals_df),
            )
            while (
                len(trees) < min(self.rounds, best_round + (self.patience or 1))
                and time.monotonic() < deadline
            ):
                tree = learner.fit(
                    residuals_df.where("NOT watched").select(vector, "label")
                )
                trees.append(
                    _tree_sql(iter(tree.toDebugString.splitlines()[1:]), self.rate)
                )
                pending_trees.append(trees[-1])
                residuals_df = _update_residuals(checkpoint_df, pending_trees)
                if len(pending_trees) == CHECKPOINT_INTERVAL:
                    checkpoint_df = residuals_df = materialize(residuals_df)
                    pending_trees = []
                if not stats.watched:
                    best_round = len(trees)
                elif (mse := _validation_mse(residuals_df)) < best_mse:
                    best_round, best_mse = len(trees), mse
        return trees[:best_round]


def _tree_sql(lines: Iterator[str], learning_rate: float) -> str:
    """Convert the next subtree in MLlib's debug output to SQL, scaling its leaves by ``learning_rate``.

    Null features take the left (``<=``) branch.
    """
    line = next(lines).strip()
    if not (split := SPLIT_PATTERN.fullmatch(line)):
        return f"{learning_rate * float(line.removeprefix('Predict: '))!r}D"
    left = _tree_sql(lines, learning_rate)
    _ = next(lines)
    right = _tree_sql(lines, learning_rate)
    return (
        f"IF({FEATURES}[{split['feature']}] > {split['threshold']}D, {right}, {left})"
    )


def _total(terms: Sequence[str]) -> str:
    """Return SQL that sums ``terms`` as an array, avoiding the deep expression tree of chained ``+`` operators."""
    return f"aggregate(array({', '.join(terms)}), 0D, (so_far, term) -> so_far + term)"


def _update_residuals(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    return df.selectExpr(FEATURES, "watched", f"label - {_total(terms)} AS label")


def _validation_mse(residuals_df: DataFrame) -> float | None:
    return residuals_df.where("watched").selectExpr("avg(pow(label, 2))").first()[0]


@dataclass(eq=False)
class BoostedTreesModel(Fitted):
    """Boosted ensemble storing, for each fit, the base prediction (the mean label) and the trees as SQL.

    Rows whose fit had no training data get a null prediction.
    """

    fits: dict[int, tuple[float, list[str]]]
    by: str | None

    def _transform(self, df: DataFrame) -> DataFrame:
        fit_predictions = (
            when(fit_id_column(self.by) == fit_id, expr(_total([f"{mean!r}D", *trees])))
            for fit_id, (mean, trees) in self.fits.items()
        )
        return df.withColumn(
            PREDICTION, coalesce(*fit_predictions, lit(None).cast("double"))
        )
