"""Detection of copy errors, where one field was copied from another row and is anomalous only in context.

A copied value follows its field's marginal distribution, while a correct value follows the distribution conditional
on its context, such as brand given model. The likelihood ratio of the two, estimated from trusted rows, is the
evidence for a copy error.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from tabloom.features.base import Fitted, Learner
from tabloom.operators.lookup import Lookup
from tabloom.operators.reshape import melt_levels

COUNT_KINDS = ("all", "value", "context", "pair")


def _count_keys(fields: Mapping[str, tuple[str, str]]) -> dict[str, Column]:
    """Build the hashed grouping keys for each field's counts. A field's keys are null if its value or context is."""
    keys = {}
    for field_index, (value, context) in enumerate(
        map(expr, pair) for pair in fields.values()
    ):
        for kind, key_parts in zip(
            COUNT_KINDS, ([lit(0)], [value], [context], [value, context])
        ):
            keys[f"_{kind}_{field_index}"] = when(
                isnotnull(value) & isnotnull(context), xxhash64(*key_parts)
            )
    return keys


@dataclass(eq=False)
class CopyErrorDetector(Learner):
    """Counts values, contexts and value-context pairs in a single aggregation.

    ``fields`` maps each field name to the SQL expressions for its value and context. ``slip_rate`` is the prior
    probability of a copy error in each field. Conditional distributions are smoothed towards the marginal
    distribution with a pseudo-count of ``prior_rows``.
    """

    fields: Mapping[str, tuple[str, str]]
    slip_rate: float = 0.01
    prior_rows: float = 1.0

    def _fit(self, df: DataFrame) -> CopyErrorModel:
        if not (0 < self.slip_rate * len(self.fields) < 1 and self.prior_rows > 0):
            raise ValueError(
                "the slip rates must add up to between 0 and 1, and prior_rows must be positive"
            )
        keys = _count_keys(self.fields)
        melted_df = melt_levels(df.withColumns(keys), list(keys)).dropna()
        count_lookup = Lookup.of(
            melted_df.groupBy("column_name", "level").agg(count("*").alias("rows"))
        )
        return CopyErrorModel(
            dict(self.fields), count_lookup, self.slip_rate, self.prior_rows
        )


@dataclass(eq=False)
class CopyErrorModel(Fitted):
    """Adds ``<field>_slip``, the probability that each field was copied, and their sum ``slip_probability``.

    Nulls, and values or contexts not seen in training, get a neutral likelihood ratio of 1.
    """

    fields: dict[str, tuple[str, str]]
    book: Lookup
    slip_rate: float
    prior_rows: float

    def _evidence(self, field_index: int) -> Column:
        total_count, value_count, context_count, pair_count = (
            col(f"_{kind}_{field_index}_rows") for kind in COUNT_KINDS
        )
        marginal = value_count / total_count
        conditional = (coalesce(pair_count, lit(0)) + self.prior_rows * marginal) / (
            context_count + self.prior_rows
        )
        return coalesce(marginal / conditional, lit(1.0))

    def _transform(self, df: DataFrame) -> DataFrame:
        keys = _count_keys(self.fields)
        with_counts_df = self.book.attach_levels(df.withColumns(keys), list(keys))
        weights = {
            f"{name}_slip": self.slip_rate * self._evidence(field_index)
            for field_index, name in enumerate(self.fields)
        }
        weights["slip_probability"] = sum(weights.values())
        total_weight = (
            weights["slip_probability"] + 1 - self.slip_rate * len(self.fields)
        )
        scored_df = with_counts_df.withColumns(
            {name: weight / total_weight for name, weight in weights.items()}
        )
        return scored_df.drop(*keys, *(f"{key}_rows" for key in keys))
