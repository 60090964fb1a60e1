"""Tests for approximate and open-ended data profiles, compared with exact single-machine results."""

import numpy as np
import pytest

from tabloom.plans.inventory import price_density_curves
from tests.support import read_pandas_table, log1p


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quartiles(row, values):
    for fraction, estimate in ((0.25, row.q1), (0.5, row["median"]), (0.75, row.q3)):
        assert (values < estimate).sum() <= (fraction + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (fraction - 0.001) * len(values) - 1


def test_density_curves_match_exact_kernel_density_estimate(spark, data_dir):
    curves = (
        price_density_curves(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
        .groupby(["table_name", "measure"])
    )
    assert len(curves) == 4
    for (table_name, measure), curve in curves:
        prices = read_pandas_table(data_dir, table_name).price
        values = (prices if measure == "price" else log1p(prices)).dropna().to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min(), values.max(), 200)
        exact_density = (
            np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / np.sqrt(2 * np.pi)
        )
        np.testing.assert_allclose(curve.x, grid, atol=1e-9)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(
            curve.density, exact_density, atol=0.001 * exact_density.max()
        )
