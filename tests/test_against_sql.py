"""Compare every job that has a SQL equivalent against DuckDB, on both sample and edge-case tables."""

import pytest

from tabloom.cli import all_jobs
from tabloom.plans import inventory_sql
from tabloom.plans.catalogue import sql as catalogue_sql
from tabloom.plans.evaluation import sql as evaluation_sql
from tabloom.plans.passengers import sql as passenger_sql
from tabloom.plans.vehicles import sql as vehicle_sql
from tabloom.streaming import sql as streaming_sql
from tests.support import assert_same_rows, run_sql, run_jobs_concurrently

JOBS = all_jobs()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        catalogue_sql,
        evaluation_sql,
        inventory_sql,
        passenger_sql,
        streaming_sql,
        vehicle_sql,
    )
    for name in JOBS
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_jobs_concurrently(
        {
            name: lambda name=name: JOBS[name](spark, data_dir).toArrow()
            for name in STATEMENTS
        }
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(data_dir, STATEMENTS[name]))
