"""MLlib gradient-boosted regression trees on binary features, trained on one weighted row per distinct feature vector.

Rows with identical features reach the same leaves, and under squared error only their count and mean label affect
splits and leaf values. Pre-aggregating them avoids scanning every row in each of boosting's hundreds of passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first

from tabloom.features.base import FEATURES, Learner
from tabloom.functions.sparse import to_sparse_struct, non_zero_entries
from tabloom.models.mllib import (
    MLlibEstimator,
    MLlibModel,
    feature_vector,
    gradient_boosting,
)
from tabloom.operators.splits import SEED, repeatable_layout
from tabloom.session import materialize

# Up to this many rows, task startup dominates the cost of a pass, so pre-aggregation is skipped.
MAX_UNGROUPED_ROWS = 32_768


@dataclass(eq=False)
class BinaryFeatureBoosting(Learner):
    """Boosted trees with squared-error loss. ``features`` is an array or vector of 0/1 values. Rows are not sampled."""

    label: str
    keys: Sequence[str]
    rounds: int = 100
    depth: int = 3
    rate: float = 0.1

    def _fit(self, df: DataFrame) -> MLlibModel:
        labelled_df = df.dropna(subset=self.label)
        label = col(self.label).cast("double")
        sparse_features = to_sparse_struct(df, FEATURES)
        make_estimator = gradient_boosting(self.rounds, self.depth, self.rate)
        num_rows, num_features, min_label, max_label = labelled_df.agg(
            count("*"), F.max(sparse_features["size"]), F.min(label), F.max(label)
        ).first()
        if num_rows <= MAX_UNGROUPED_ROWS:
            return MLlibEstimator(make_estimator, self.label, self.keys).fit(df)
        # Decimal addition is exact, so the mean does not depend on row order.
        scaled_mean = avg(
            ((label - min_label) / (max_label - min_label or 1)).cast("decimal(18, 17)")
        ).cast("double")
        grouped_df = materialize(
            labelled_df.groupBy(
                non_zero_entries(sparse_features)["index"].alias("flags")
            ).agg(
                first(feature_vector(df, None)).alias(FEATURES),
                (min_label + (max_label - min_label) * scaled_mean).alias("label"),
                count("*").alias("weight"),
            )
        )
        # Declare the features binary; otherwise MLlib only splits on those it finds set in a sample of the groups.
        metadata = {
            "ml_attr": {
                "num_attrs": num_features,
                "attrs": {"binary": [{"idx": i} for i in range(num_features)]},
            }
        }
        with repeatable_layout(
            grouped_df, ["flags"], grouped_df.columns[1:], grouped_df.count()
        ) as train_df:
            model = (
                make_estimator(num_rows, SEED)
                .setWeightCol("weight")
                .fit(train_df.withMetadata(FEATURES, metadata))
            )
        return MLlibModel({0: [model]}, None, None)
