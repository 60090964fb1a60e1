"""Tests that streaming jobs match batch results after a restart, a replayed micro-batch and additional input."""

from collections import Counter

import pytest

from tabloom.plans.vehicles.scoring import saved_model_scoring
from tabloom.session import create_local_dataframe
from tabloom.streaming import keyed_table, listings, monitors, sql
from tests.delivered_records import expected_accepted_records
from tests.support import assert_same_rows, records, run_sql, write_table


@pytest.fixture
def in_two_runs(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a function that runs a job on the second half of a table, then again after the first half arrives.

    With ``crash``, the first run fails after its micro-batch is written but before it is committed.
    """

    def run(job, streaming_table: str, *static_tables: str, crash: bool = True):
        data_dir = str(tmp_path / "in")
        output_dir = str(tmp_path / "out")
        rows = records(awkward_dir, streaming_table)
        for name in static_tables:
            write_table(data_dir, name, records(awkward_dir, name))
        write_table(data_dir, streaming_table, rows[len(rows) // 2 :])
        original_write_batch = keyed_table.write_batch

        def write_and_crash(*args):
            original_write_batch(*args)
            raise RuntimeError("stopped on purpose")

        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped on purpose"
            ):
                patch.setattr(keyed_table, "write_batch", write_and_crash)
                job(spark, data_dir, output_dir)
        else:
            job(spark, data_dir, output_dir)
        write_table(data_dir, streaming_table, rows[: len(rows) // 2], part=1)
        return job(spark, data_dir, output_dir)

    return run


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (monitors.stream_category_prices, ["catalogue", "category_keywords"]),
        (monitors.stream_confusion_counts, ["passenger_runs"]),
        (monitors.stream_level_drift, ["vehicles_test", "vehicles_train"]),
    ],
)
def test_aggregates_resume_without_data_loss_or_double_counting(
    in_two_runs, awkward_dir, job, tables
):
    assert_same_rows(
        in_two_runs(job, *tables).toArrow(),
        run_sql(awkward_dir, getattr(sql, job.__name__.upper())),
    )


def test_upsert_keeps_latest_listing_export_regardless_of_arrival_order(
    in_two_runs, awkward_dir
):
    files = sorted(
        records(awkward_dir, "csv_files"),
        key=lambda file: (file["exported_at"], file["file_id"]),
    )
    versions = [
        *records(awkward_dir, "vehicles_train"),
        *expected_accepted_records(files, "vehicles", ["id", "price"]),
    ]
    actual_df = in_two_runs(listings.vehicle_csv_upsert, "csv_files", "vehicles_train")
    latest_by_id = {
        row["id"]: tuple(row.get(name) for name in actual_df.columns)
        for row in versions
    }
    assert Counter(map(tuple, actual_df.collect())) == Counter(latest_by_id.values())


def test_snapshots_keep_latest_versions_and_avoid_reading_old_batches(
    spark, tmp_path, monkeypatch
):
    def make_df(*rows):
        return create_local_dataframe(spark, rows, "key string, exported int")

    monkeypatch.setattr(keyed_table, "BATCHES_PER_SNAPSHOT", 2)
    table = keyed_table.KeyedTable(
        spark, str(tmp_path), make_df().schema, ["key"], ["exported"]
    )
    assert table.read().isEmpty()
    table.start_from(make_df(("kept", 0), ("late", 0)))
    batches = [
        make_df(("late", 5), (None, 1)),
        make_df(("new", 1)),
        make_df(("late", 3), (None, 2)),
    ]
    for batch_id in (0, 1, 1, 2):
        table.upsert(batches[batch_id], batch_id)
    assert Counter(table.read().collect()) == Counter(
        [("kept", 0), ("late", 5), ("new", 1), (None, 2)]
    )
    assert not [path for path in table.read().inputFiles() if "before_batch=0" in path]


def test_stream_scores_each_listing_once_and_matches_batch(
    spark, in_two_runs, awkward_dir
):
    actual_df = in_two_runs(
        listings.stream_vehicle_scoring, "vehicles_test", "vehicles_train", crash=False
    )
    assert_same_rows(
        actual_df.select("id", "predicted_price").toArrow(),
        saved_model_scoring(spark, awkward_dir).toArrow(),
    )
