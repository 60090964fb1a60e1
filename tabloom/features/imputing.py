"""Missing value imputation. Observed values are never modified, and the label is neither used nor imputed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml import Model, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    min_by,
    struct,
)

from tabloom.features.base import (
    Fitted,
    Learner,
    to_per_fit_list,
    fit_id_column,
    per_fit_lookup_sql,
)
from tabloom.features.bayesian_imputing import BayesianImputer
from tabloom.features.iterative_imputing import IterativeImputer, column_means
from tabloom.functions.numeric import feature_array
from tabloom.functions.sql_text import double, double_array_sql, quoted
from tabloom.operators.donors import DonorIndex
from tabloom.operators.profile import level_counts
from tabloom.operators.reshape import level_sort_key, require_columns
from tabloom.session import run_concurrently


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns))


@dataclass(eq=False)
class MeanImputer(Learner):
    """Imputes numeric columns with their mean."""

    columns: Sequence[str]
    weight: str | None = None
    by: str | None = None

    def _fit(self, df: DataFrame) -> MeanImputerModel:
        weight = quoted(self.weight) if self.weight else 1
        mean_exprs = [
            F.expr(
                f"sum({weight} * double({x})) / sum(IF({x} IS NULL, NULL, {weight}))"
            )
            for x in map(quoted, self.columns)
        ]
        means_by_fit = {
            fit_id: means
            for fit_id, *means in df.groupBy(fit_id_column(self.by))
            .agg(*mean_exprs)
            .collect()
        }
        return MeanImputerModel(
            dict(
                zip(
                    self.columns,
                    zip(*to_per_fit_list(means_by_fit, [None] * len(mean_exprs))),
                )
            ),
            self.by,
        )


@dataclass(eq=False)
class MeanImputerModel(Fitted):
    """Stores each column's mean per fit. Columns that were all null during fitting are not imputed."""

    means: dict[str, Sequence[float | None]]
    by: str | None

    def _transform(self, df: DataFrame) -> DataFrame:
        fill_exprs = {
            name: f"coalesce({quoted(name)}, {per_fit_lookup_sql(means, self.by)})"
            for name, means in self.means.items()
        }
        return df.withColumns({name: F.expr(expr) for name, expr in fill_exprs.items()})


@dataclass(eq=False)
class ModeImputer(Learner):
    """Imputes categorical columns of any type with their mode, breaking ties by the smallest level."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> ModeImputerModel:
        mode_expr = min_by("level", struct(-col("n"), level_sort_key(df), "level"))
        modes_df = (
            level_counts(df, self.columns)
            .dropna()
            .groupBy("column_name")
            .agg(mode_expr)
        )
        return ModeImputerModel(dict(modes_df.collect()))


@dataclass(eq=False)
class ModeImputerModel(Fitted):
    """Stores each column's mode as a string. Columns that were all null during fitting are not imputed."""

    modes: dict[str, str]

    def _transform(self, df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        return df.withColumns(
            {
                name: coalesce(name, lit(mode).cast(dtypes[name]))
                for name, mode in self.modes.items()
            }
        )


def _centred_point(means: dict[str, float | None]) -> Column:
    return F.expr(
        f"array({', '.join(f'{quoted(name)} - {double(mean or 0)}' for name, mean in means.items())})"
    )


@dataclass(eq=False)
class KNNImputer(Learner):
    """Imputes a value with the mean of its donors, the nearest training rows where that column is non-null.

    Falls back to the column mean if there are no donors. Distance is Euclidean over the columns observed in both rows,
    rescaled to the full column count. The search is exact by default; a positive ``slack`` makes it approximate,
    allowing donors at up to 1 + slack times the exact distance.
    """

    columns: Sequence[str]
    keys: Sequence[str]
    neighbours: int = 3
    slack: float = 0.0

    def _fit(self, df: DataFrame) -> KNNImputerModel:
        means = column_means(df, self.columns)
        donor_struct = struct(
            struct(*self.keys).alias("key"), feature_array(self.columns).alias("values")
        )
        donors_df = df.select(lit(0), _centred_point(means), donor_struct).toDF(
            "space", "point", "member"
        )
        return KNNImputerModel(means, self.keys, self.neighbours, self.slack, donors_df)


@dataclass(eq=False)
class KNNImputerModel(Fitted):
    """Fitted KNN imputer that stores the donor rows as a DataFrame."""

    means: dict[str, float | None]
    keys: Sequence[str]
    neighbours: int
    slack: float
    donors: DataFrame

    @cached_property
    def index(self) -> DonorIndex:
        """Nearest-neighbour index over all donors, built lazily and cached."""
        return DonorIndex.build(self.donors, self.neighbours)

    def filled_cells(self, df: DataFrame) -> DataFrame:
        """Return one row per missing value: keys, ``measure``, ``filled_value`` and ``donors`` (nearest first)."""
        missing_df = (
            df.select(
                struct(*self.keys).alias("key"),
                _centred_point(self.means).alias("point"),
            )
            .selectExpr("*", "posexplode(point) AS (position, value)")
            .where("value IS NULL")
        )
        mean_sql = f"{double_array_sql(self.means.values())}[position]"
        # Skip all-null rows and columns: they cannot match a donor and would needlessly be compared with every one.
        queries_df = missing_df.where(
            f"array_max(point) IS NOT NULL AND {mean_sql} IS NOT NULL"
        ).selectExpr(
            "0 AS space",
            "struct(key, position) AS query",
            "array_append(point, double(position)) AS point",
        )
        neighbours_df = (
            self.index.search(queries_df, self.slack)
            .groupBy("query.key", "query.position")
            .agg(
                F.expr("avg(member.values[query.position]) AS lent"),
                F.expr(
                    "sort_array(collect_list(struct(distance, member.key AS donor))) AS donors"
                ),
            )
        )
        return missing_df.join(neighbours_df, ["key", "position"], "left").select(
            "key.*",
            lit(list(self.means))[col("position")].alias("measure"),
            F.expr(f"coalesce(lent, {mean_sql}) AS filled_value"),
            "donors",
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        fill_map = map_from_entries(
            collect_list(struct("measure", "filled_value"))
        ).alias("_fills")
        joined_df = df.join(
            self.filled_cells(df).groupBy(*self.keys).agg(fill_map),
            list(self.keys),
            "left",
        )
        imputed_df = joined_df.withColumns(
            {name: coalesce(name, col("_fills")[name]) for name in self.means}
        )
        return imputed_df.select(*df.columns)


@dataclass(eq=False)
class NullRowFilter(Fitted):
    """Drops rows with a null in any of ``columns``."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.dropna(subset=list(self.columns))


@dataclass(eq=False)
class TableImputer(Learner):
    """Imputes categorical columns by mode and numeric columns by ``strategy``: 'mean', 'iterative', 'bayesian', 'knn'.

    If ``strategy`` is None, incomplete rows are dropped instead. 'knn' requires the key columns in ``keys``.
    """

    label: str
    numeric: Sequence[str]
    categorical: Sequence[str]
    strategy: str | None = "mean"
    keys: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> Model:
        feature_cols = [*self.numeric, *self.categorical]
        require_columns(df, [self.label, *feature_cols, *self.keys])
        if self.label in feature_cols:
            raise ValueError(f"the label {self.label} cannot be imputed")
        if self.strategy is None:
            return NullRowFilter(feature_cols)
        strategies = {
            "mean": MeanImputer(self.numeric),
            "iterative": IterativeImputer(self.numeric),
            "bayesian": BayesianImputer(self.numeric),
            "knn": KNNImputer(self.numeric, self.keys),
        }
        if self.strategy not in strategies:
            raise ValueError(
                f"unknown strategy {self.strategy!r}; choose one of {', '.join(strategies)} or None"
            )
        if self.strategy == "knn" and not self.keys:
            raise ValueError("strategy 'knn' needs the key columns")
        imputers = [
            imputer
            for imputer in (ModeImputer(self.categorical), strategies[self.strategy])
            if imputer.columns
        ]
        return PipelineModel(
            run_concurrently(
                df.sparkSession, [partial(imputer.fit, df) for imputer in imputers]
            )
        )
