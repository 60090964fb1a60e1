"""Tests for running totals, row numbering, quantiles and splits, with groups that span many partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from tabloom.operators.metrics import auroc_scores, original_scale_score
from tabloom.operators.ordering import add_row_numbers, running_totals
from tabloom.operators.quantiles import describe, upper_fence
from tabloom.operators.splits import (
    deduplicate_with_weights,
    holdout_split,
    sample_exact,
    stratified_folds,
)
from tabloom.plans.vehicles.listings import (
    vehicle_stratified_folds,
    vehicle_trial_sample,
)
from tabloom.session import create_local_dataframe
from tests.support import auroc, records

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return skewed data: half of the rows in one group, a quarter in the null group, and the rest in small groups."""
    group_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN NULL ELSE string(id % 400) END AS g"
    return spark.range(3001).selectExpr(
        "id", group_expr, "double(pmod(hash(id), 500)) / 7 AS x"
    )


def test_running_totals_match_cumulative_sums(skewed):
    actual = running_totals(skewed, ["g"], ["id"], ["x"]).toPandas().sort_values("id")
    grouped = actual.groupby("g", dropna=False).x
    np.testing.assert_allclose(actual.x_upto, grouped.cumsum())
    np.testing.assert_allclose(actual.x_total, grouped.transform("sum"))


def test_row_numbers_follow_sort_order(skewed):
    actual = (
        add_row_numbers(skewed, [desc("x"), "id"])
        .toPandas()
        .sort_values(["x", "id"], ascending=[False, True])
    )
    assert actual.place.tolist() == list(range(1, 3002))


def test_describe_matches_pandas(skewed):
    actual = (
        describe(skewed, ["g"], "x")
        .toPandas()
        .fillna({"g": ""})
        .set_index("g")
        .sort_index()
    )
    np.testing.assert_allclose(
        actual, skewed.toPandas().fillna({"g": ""}).groupby("g").x.describe(), atol=1e-9
    )


def test_upper_fence_is_interpolated_and_none_for_all_null_input(spark):
    df = create_local_dataframe(spark, [(1,), (2,), (3,), (4,), (7,), (None,)], "x int")
    assert upper_fence(df, "x") == 7
    assert upper_fence(df.where("x IS NULL"), "x") is None


def test_auroc_counts_ties_as_half(skewed):
    scored_df = skewed.selectExpr("x", "x + id % 50 > 60 AS truth")
    scored_pdf = scored_df.toPandas()
    assert auroc_scores(scored_df, [], "truth", "x").first().score == pytest.approx(
        auroc(scored_pdf.truth, scored_pdf.x)
    )


def test_original_scale_score_inverts_log_transform(spark):
    log_scale_df = create_local_dataframe(
        spark, [(10, 13), (0, 4)], "y int, p int"
    ).selectExpr("log1p(y) AS y", "log1p(p) AS p")
    assert log_scale_df.agg(original_scale_score("y", "p")).first()[0] == pytest.approx(
        -(12.5**0.5)
    )


@pytest.mark.parametrize(
    ("size", "fraction", "held_out"),
    [(0, 0.2, 0), (1, 0.2, 1), (30, 0.1, 3), (50_001, 0.2, 10_001)],
)
def test_holdout_size_is_rounded_up_exactly(spark, size, fraction, held_out):
    assert (
        holdout_split(spark.range(size), ["id"], fraction)
        .where("split = 'val'")
        .count()
        == held_out
    )


def test_sample_depends_on_seed_not_row_order(skewed):
    def sample_ids(df, seed):
        return {row.id for row in sample_exact(df, ["id"], 0.2, seed).collect()}

    assert len(sample_ids(skewed, 1)) == 600
    assert (
        sample_ids(skewed, 1)
        == sample_ids(skewed.repartition(3).sortWithinPartitions("x"), 1)
        != sample_ids(skewed, 2)
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_exact(skewed, ["id"], 20)


@pytest.mark.parametrize("stratum", ["g", "id"])
def test_folds_depend_on_seed_not_row_order(skewed, stratum):
    def assign_folds(df, seed):
        return dict(
            stratified_folds(df, ["id"], [stratum], seed=seed)
            .select("id", "fold")
            .collect()
        )

    assert (
        assign_folds(skewed, 1)
        == assign_folds(skewed.repartition(3), 1)
        != assign_folds(skewed, 2)
    )


def test_listing_folds_are_balanced_per_price_and_overall(spark, small_dir):
    folds_pdf = vehicle_stratified_folds(spark, small_dir).toPandas()
    counts = pd.crosstab(folds_pdf.price, folds_pdf.fold)
    assert list(counts.columns) == [0, 1, 2, 3, 4]
    assert np.ptp(counts.to_numpy(), axis=1).max() <= 1 and np.ptp(counts.sum()) <= 1


def test_trial_sample_returns_one_fifth_of_listings_unchanged(spark, awkward_dir):
    listings_by_id = {row["id"]: row for row in records(awkward_dir, "vehicles_train")}
    sample = vehicle_trial_sample(spark, awkward_dir).collect()
    assert len({row.id for row in sample}) == len(sample) == len(listings_by_id) / 5
    assert all(row.asDict() == listings_by_id[row.id] for row in sample)


def test_duplicates_collapse_into_one_weighted_row(spark):
    df = create_local_dataframe(
        spark, [("a", None), ("a", None), (None, "a")], "x string, y string"
    )
    actual = deduplicate_with_weights(df, "id", "weight", copies=2).collect()
    assert {(row.x, row.weight) for row in actual} == {("a", 4), (None, 2)}
    assert len({row.id for row in actual}) == 2
