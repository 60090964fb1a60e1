"""Tests for physical plan properties that affect performance on large inputs."""

import pytest

from tabloom.operators.ordering import top_k_per_key
from tabloom.plans.catalogue.products import (
    material_components,
    product_colors_and_descriptions,
)
from tabloom.plans.passengers.manifest import passenger_features
from tabloom.plans.vehicles.listings import (
    vehicle_low_price_label,
    vehicle_pooled_features,
    vehicle_trial_sample,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        material_components,
        product_colors_and_descriptions,
        passenger_features,
        vehicle_pooled_features,
        vehicle_trial_sample,
    ],
)
def test_row_wise_jobs_have_no_shuffle_join_or_python_udf(
    spark, small_dir, plan_of, job
):
    plan = plan_of(job(spark, small_dir))
    assert not [
        operator for operator in ("Exchange", "Join", "Python") if operator in plan
    ]


def test_scans_prune_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(vehicle_low_price_label(spark, small_dir))
    assert (
        "ReadSchema: struct<id:bigint,price:bigint>" in plan
        and "ReadSchema: struct<price:string>" in plan
    )


def test_top_k_per_key_applies_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        top_k_per_key(
            spark.range(100).selectExpr("id", "id % 2 AS k"), ["k"], ["id"], 3
        )
    )
    assert "row_number(), 3, Partial" in plan
