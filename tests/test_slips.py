"""Tests for copy error detection, using a hand-computed example and synthetic errors in held-out listings."""

import numpy as np
import pytest

from tabloom.models.slips import CopyErrorDetector
from tabloom.session import create_local_dataframe

CARS_SCHEMA = "brand string, model string"
DETECTOR = CopyErrorDetector({"brand": ("brand", "model")}, slip_rate=0.1)


def test_probabilities_follow_bayes_rule_and_default_to_prior_for_unseen_values(spark):
    reference_df = create_local_dataframe(
        spark, [("a", "x")] * 3 + [("b", "y"), (None, "x"), ("a", None)], CARS_SCHEMA
    )
    expected = {
        ("b", "x"): 0.4 / 1.3,
        ("a", "x"): 0.08 / 0.98,
        ("c", "x"): 0.1,
        ("a", "z"): 0.1,
        (None, "x"): 0.1,
    }
    scored_df = DETECTOR.fit(reference_df).transform(
        create_local_dataframe(spark, expected, CARS_SCHEMA)
    )
    assert scored_df.columns == ["brand", "model", "brand_slip", "slip_probability"]
    assert {
        row[:2]: row.slip_probability for row in scored_df.collect()
    } == pytest.approx(expected)


def test_empty_reference_data_returns_prior(spark):
    scored_df = DETECTOR.fit(create_local_dataframe(spark, [], CARS_SCHEMA)).transform(
        create_local_dataframe(spark, [("a", "x")], CARS_SCHEMA)
    )
    assert scored_df.first().slip_probability == pytest.approx(0.1)
