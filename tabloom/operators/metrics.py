"""Evaluation metrics as grouped aggregates, so that every model, run and fold is scored in one pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    expm1,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tabloom.functions.sql_text import quoted
from tabloom.operators.ordering import Order, running_totals

# Log loss clips the probability of the true class to this lower bound.
MIN_PROBABILITY = 1e-15

Scorer = Callable[[DataFrame, Sequence[str], str, str], DataFrame]


def mse(truth: str, prediction: str) -> Column:
    """Aggregate: the mean squared error over rows where both values are non-null."""
    error = col(truth).cast("double") - col(prediction)
    return avg(error * error)


def mae(truth: str, prediction: str) -> Column:
    """Aggregate: the mean absolute error over rows where both values are non-null."""
    return avg(F.abs(col(truth) - col(prediction)))


def r_squared(truth: str, prediction: str) -> Column:
    """Aggregate: the coefficient of determination (R squared), or null if the label is constant."""
    return when(
        F.min(truth) < F.max(truth),
        1 - try_divide(mse(truth, prediction), var_pop(truth)),
    )


def original_scale_score(truth: str, prediction: str) -> Column:
    """Aggregate: the negative RMSE after inverting ``log1p`` on both columns, so greater is better."""
    return -sqrt(avg(F.pow(expm1(truth) - expm1(prediction), 2)))


def accuracy(truth: str, prediction: str) -> Column:
    """Aggregate: the fraction of rows classified correctly."""
    return avg((col(truth) == col(prediction)).cast("int"))


def balanced_accuracy(truth: str, prediction: str) -> Column:
    """Aggregate: the mean of the true-positive and true-negative rates, equal to the AUROC of hard predictions."""
    is_correct = (col(truth) == col(prediction)).cast("int")
    return (avg(when(col(truth), is_correct)) + avg(when(~col(truth), is_correct))) / 2


def log_loss(truth: str, probability: str) -> Column:
    """Aggregate: the clipped binary cross-entropy for a boolean label."""
    true_class_prob = when(col(truth), col(probability)).otherwise(1 - col(probability))
    return avg(-log(least(greatest(true_class_prob, lit(MIN_PROBABILITY)), lit(1.0))))


def confusion_counts(truth: str, prediction: str) -> list[Column]:
    """Return the ``tp``, ``fp``, ``tn`` and ``fn`` aggregates of two boolean columns, with true as positive."""
    actual = col(truth)
    predicted = col(prediction)
    conditions = {
        "tp": actual & predicted,
        "fp": ~actual & predicted,
        "tn": ~actual & ~predicted,
        "fn": actual & ~predicted,
    }
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def regression_report(
    scored: DataFrame, by: Sequence[str], truth: str, prediction: str
) -> DataFrame:
    """Return each group's row count ``n``, error metrics, R squared, calibration line and label range."""
    has_variance = F.min(truth) < F.max(truth)
    return (
        scored.dropna(subset=[truth, prediction])
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            mse(truth, prediction).alias("mse"),
            sqrt(mse(truth, prediction)).alias("rmse"),
            mae(truth, prediction).alias("mae"),
            r_squared(truth, prediction).alias("r2"),
            when(has_variance, regr_slope(prediction, truth)).alias("slope"),
            when(has_variance, regr_intercept(prediction, truth)).alias("intercept"),
            F.min(truth).alias(f"min_{truth}"),
            F.max(truth).alias(f"max_{truth}"),
        )
    )


def rmse_scores(
    scored: DataFrame, by: Sequence[str], truth: str, prediction: str
) -> DataFrame:
    """Return each group's row count ``n`` and its RMSE as ``score``."""
    non_null_df = scored.dropna(subset=[truth, prediction])
    return non_null_df.groupBy(*by).agg(
        count("*").alias("n"), sqrt(mse(truth, prediction)).alias("score")
    )


def accuracy_scores(
    scored: DataFrame, by: Sequence[str], truth: str, prediction: str
) -> DataFrame:
    """Return each group's row count ``n`` and its accuracy as ``score``."""
    return scored.groupBy(*by).agg(
        count("*").alias("n"), accuracy(truth, prediction).alias("score")
    )


def _cumulative_class_counts(
    scored: DataFrame, by: Sequence[str], truth: str, score: str
) -> DataFrame:
    """Return cumulative positive (``pos``) and negative (``neg``) counts over distinct scores in descending order."""
    actual = col(truth).cast("boolean")
    counts_df = (
        scored.dropna(subset=[truth, score])
        .groupBy(*by, (-col(score).cast("double")).alias("negated"))
        .agg(
            count_if(actual).alias("pos"),
            count_if(~actual).alias("neg"),
            lit(1).alias("point"),
        )
    )
    return running_totals(counts_df, by, ["negated"], ["pos", "neg", "point"])


def roc_curves(
    scored: DataFrame, by: Sequence[str], truth: str, score: str
) -> DataFrame:
    """Return each group's ROC curve, with point 0 at the origin followed by one point per distinct score."""
    points_df = _cumulative_class_counts(scored, by, truth, score).selectExpr(
        "*", "explode(IF(point_upto = 1, array(0, 1), array(1))) AS reached"
    )
    return points_df.selectExpr(
        *map(quoted, by),
        "reached * point_upto AS point_no",
        "IF(reached = 1, 0 - negated, NULL) AS threshold",
        "reached * pos_upto AS tp",
        "reached * neg_upto AS fp",
        "try_divide(reached * pos_upto, pos_total) AS tpr",
        "try_divide(reached * neg_upto, neg_total) AS fpr",
    )


def auroc_scores(
    scored: DataFrame, by: Sequence[str], truth: str, score: str
) -> DataFrame:
    """Return each group's row count ``n`` and its exact AUROC as ``score``, which is null if a class is absent."""
    auroc_expr = (
        "try_divide(sum(neg * (pos_upto - pos / 2)), double(sum(pos)) * sum(neg))"
    )
    return (
        _cumulative_class_counts(scored, by, truth, score)
        .groupBy(*by)
        .agg(expr("sum(pos + neg) AS n"), expr(f"{auroc_expr} AS score"))
    )


def fold_scores(
    scored: DataFrame, by: Sequence[str], truth: str, prediction: str, scorer: Scorer
) -> DataFrame:
    """Return the ``fold_score`` for each group and ``fold``.

    Each row also has the group's pooled score and the mean and population standard deviation of its fold scores.
    """
    # Duplicate each row with a null fold, so that the pooled score is computed in the same aggregation.
    duplicated_df = scored.withColumn("fold", explode(array("fold", lit(None))))
    group_window = Window.partitionBy(*by)
    fold_score = when(isnotnull("fold"), col("score"))
    return (
        scorer(duplicated_df, [*by, "fold"], truth, prediction)
        .select(
            *by,
            "fold",
            "n",
            col("score").alias("fold_score"),
            avg(fold_score).over(group_window).alias("mean_score"),
            stddev_pop(fold_score).over(group_window).alias("std_score"),
            F.max(when(isnull("fold"), col("score")))
            .over(group_window)
            .alias("pooled_score"),
        )
        .dropna(subset="fold")
    )


def model_priority(model_names: Sequence[str]) -> Column:
    """Return the position of ``model_name`` in ``model_names``, to break ties in favour of the model listed first."""
    return array_position(lit(list(model_names)), col("model_name"))


def select_best_model(metrics_df: DataFrame, order: Order) -> str | None:
    """Return the first ``model_name`` when sorted by ``order``, or None if ``metrics_df`` is empty."""
    best_row = metrics_df.orderBy(*order).first()
    return None if best_row is None else best_row.model_name
