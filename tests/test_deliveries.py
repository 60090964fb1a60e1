"""Tests for auditing and loading delivered CSV files."""

import re
from collections import Counter

import pandas as pd
import pytest

from tabloom.plans.deliveries import loads
from tabloom.session import create_local_dataframe
from tabloom.sources.deliveries import filter_accepted, parse_records, refused
from tests.delivered_records import expected_accepted_records, parse_csv_rows
from tests.support import records


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(data_dir):
    return sorted(records(data_dir, "csv_files"), key=lambda file: file["file_id"])


def assert_records_equal(actual_df, expected: list[dict]):
    assert expected
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        tuple(row[name] for name in actual_df.columns) for row in expected
    )


def test_audit_reports_every_file(spark, data_dir, files):
    actual = {
        row.file_id: row[2:]
        for row in loads.csv_delivery_audit(spark, data_dir).collect()
    }
    first_seen = {}
    assert len(actual) == len(files)
    for file in files:
        rows, columns = parse_csv_rows(file["body"]), list(
            loads.DATASET_SCHEMAS.get(file["dataset"], ())
        )
        if columns and rows:
            missing_columns = (
                ",".join(name for name in columns if name not in rows[0]) or None
            )
            num_ragged_rows = sum(len(row) != len(rows[0]) for row in rows)
            expected = (
                "ok" if rows[0] == columns else "bad_header",
                missing_columns,
                len(rows) - 1,
                num_ragged_rows,
            )
        else:
            expected = ("empty" if columns else "unknown", None, 0, 0)
        assert actual[file["file_id"]] == (
            *expected,
            first_seen.get((file["dataset"], file["body"])),
        )
        if file["body"] is not None:
            first_seen.setdefault((file["dataset"], file["body"]), file["file_id"])


def test_catalogue_load_preserves_text(spark, data_dir, files, tmp_path):
    assert_records_equal(
        loads.catalogue_csv_load(spark, data_dir, str(tmp_path)),
        expected_accepted_records(files, "catalogue", ["row_no"]),
    )
    assert "wrong_cell_count" in set(
        pd.read_parquet(tmp_path / "catalogue_load" / "refused").reason
    )


def test_passenger_load_deduplicates_keeping_first_record(spark, data_dir, files):
    valid_records = expected_accepted_records(
        files, "passengers", ["passenger_id", "transported"]
    )
    first_by_id = {
        row["passenger_id"]: row
        for row in reversed(valid_records)
        if re.fullmatch(r"\d+_\d{1,9}", row["passenger_id"])
    }
    for passenger_id, row in first_by_id.items():
        deck, number, side = [
            *(row["cabin"].split("/") if row["cabin"] else []),
            None,
            None,
            None,
        ][:3]
        row.update(member_no=int(passenger_id.split("_")[1]), deck=deck, deck_side=side)
        row.update(deck_num=float(number) if number and number.isdigit() else None)
    assert_records_equal(
        loads.passenger_csv_load(spark, data_dir), list(first_by_id.values())
    )


def test_extra_listing_load_parses_integers_and_assigns_unique_keys(
    spark, data_dir, files
):
    expected = expected_accepted_records(files, "extra")
    for row in expected:
        for name in ("milage", "price"):
            digits = re.sub(r"\D", "", row[name] or "")
            row[name] = int(digits) if digits and int(digits) < 2**63 else None
    actual_df = loads.extra_listing_csv_load(spark, data_dir)
    assert_records_equal(actual_df.drop("listing_key"), expected)
    assert actual_df.select("listing_key").dropna().distinct().count() == len(expected)


def test_rejected_records_include_reason(spark):
    # Synthetic files, deliberately malformed.
    bodies = ["id,size\n1,2.5\n2\nNA,1\n3,large\n", "size,id\n1,2\n", None, "id,size"]
    parsed_df = parse_records(
        create_local_dataframe(spark, enumerate(bodies), "file_id int, body string"),
        {"id": "int", "size": "double"},
        ["id"],
    )
    assert filter_accepted(parsed_df).collect() == [(0, 1, 1, 2.5)]
    assert refused(parsed_df).collect() == [
        (0, 2, "wrong_cell_count", "2"),
        (0, 3, "missing_id", "NA,1"),
        (0, 4, "malformed_size", "3,large"),
        (1, None, "bad_header", None),
        (2, None, "empty", None),
    ]


def test_long_field_is_not_truncated(spark):
    note = 'a "b",\r\n' * 200_000
    body = 'note\n"' + note.replace('"', '""') + '"\n'
    assert (
        parse_records(
            create_local_dataframe(spark, [(1, body)], "file_id int, body string"),
            {"note": "string"},
        )
        .first()
        .note
        == note
    )
