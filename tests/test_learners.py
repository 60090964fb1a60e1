"""Tests for the library's estimators, using single-machine reference results and synthetic data with known signal."""

from dataclasses import replace

import numpy as np
import pytest
from tabloom.models import blocks
from tabloom.models.mllib import MLlibEstimator, gradient_boosting
from tabloom.plans.catalogue.price_models import TREE_MODELS
from tests.support import r_squared


@pytest.fixture
def planted(spark):
    """Return synthetic data with label ``a * b + a`` for the first two features. The third is noise with some nulls."""
    a, b, noise = (f"pmod(hash(id, {salt}), 200) / 100 - 1" for salt in range(3))
    df = spark.range(1500).selectExpr(
        "id",
        "int(id % 3) AS fold",
        f"array({a}, {b}, IF(id % 9 = 0, NULL, {noise})) AS features",
    )
    return df.selectExpr("*", "features[0] * features[1] + features[0] AS y")


def as_arrays(df):
    pdf = df.toPandas().sort_values("id")
    return np.array(pdf.features.tolist(), float), pdf


def test_catalogue_random_forest_ranks_rare_high_impact_flag_first(spark):
    features_expr = "array(double(id % 1000 = 7), double(id % 2), double(id % 3 = 0), double(id % 7 = 0)) AS features"
    price_expr = "30 * features[0] + features[1] + sin(id) AS log_price"
    df = spark.range(10_000).selectExpr("id AS row_no", features_expr, price_expr)
    assert TREE_MODELS["RandomForest"].fit(df).importances.argmax() == 0


def test_grouped_models_score_in_one_scan_and_match_separate_fits(spark, capsys):
    column_exprs = (
        "int(id % 3) AS fit",
        "array(sin(id), cos(id * id)) AS features",
        "IF(fit < 2, fit + sin(id), NULL) AS y",
    )
    df = spark.range(600).selectExpr("id", *column_exprs)
    model_spec = gradient_boosting(rounds=2, depth=2, bins=8, feature_share=0.5)
    scored_df = (
        MLlibEstimator(model_spec, "y", ["id"], bags=2, by="fit").fit(df).transform(df)
    )
    scored_df.explain()
    assert capsys.readouterr().out.count("Range") == 1
    expected = dict.fromkeys(range(600))
    for group_df in (df.where("fit = 0"), df.where("fit = 1")):
        scored_group_df = (
            MLlibEstimator(model_spec, "y", ["id"], bags=2)
            .fit(group_df)
            .transform(group_df)
        )
        expected |= scored_group_df.select("id", "prediction").collect()
    assert dict(scored_df.select("id", "prediction").collect()) == pytest.approx(
        expected
    )


def test_blocks_merge_hierarchically_and_survive_cache_eviction(
    spark, planted, monkeypatch
):
    def count_passes(block):
        block.passes = getattr(block, "passes", 0) + 1
        return {"visits": np.array([len(block.x) * block.passes])}

    monkeypatch.setattr(blocks, "MAX_PARTITION_CELLS", 900)
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 2)
    monkeypatch.setattr(blocks, "PASSES_PER_CHECKPOINT", 3)
    with blocks.DistributedBlocks(planted, ["id"], {}) as distributed_blocks:
        assert distributed_blocks.parts == 5
        for num_passes in range(1, 5):
            assert (
                distributed_blocks.advance(count_passes)["visits"] == 1500 * num_passes
            )
            spark.catalog.clearCache()
