"""Tests for CSV schema inference, compared with Python's CSV reader. The edge case files are synthetic."""

import math
import re
from collections import defaultdict

import pandas as pd
import pytest

from tabloom.plans.deliveries.undeclared import csv_inferred_load
from tabloom.sources.csv_files import MISSING_TOKENS
from tabloom.sources.inference import read_schemaless_csv
from tests.delivered_records import parse_csv_rows
from tests.support import records, write_table

EDGE_CASE_FILES = [
    (
        "odd",
        'id,note,big,huge,zero,flag\n007,"two\r\nlines, ""quoted""",9223372036854775807,1e999,-0.0,TRUE\n',
    ),
    (
        "odd",
        'flag,id,Flag,a.b`c,big,zero,NA\r\nfalse,12,"NA", 1,9223372036854775808,0,😀\r\n\r\nragged\r\n',
    ),
    ("odd", "only,a header"),
    ("odd", "id,id\n1,2"),
    ("odd", "id,\n1,2"),
    ("odd", None),
    ("../Odd name", "n\n1\n1\n-2"),
    ("", "lonely\n"),
    ("all refused", ""),
]


def infer_and_cast(cells):
    integer_pattern = "-?(0|[1-9][0-9]*)"
    if cells and all(cell.lower() in ("true", "false") for cell in cells):
        return "boolean", [cell.lower() == "true" for cell in cells]
    if cells and all(
        re.fullmatch(integer_pattern, cell) and -(2**63) <= int(cell) < 2**63
        for cell in cells
    ):
        return "bigint", list(map(int, cells))
    number_pattern = integer_pattern + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    if cells and all(
        re.fullmatch(number_pattern, cell) and math.isfinite(float(cell))
        for cell in cells
    ):
        return "double", list(map(float, cells))
    return "string", cells


def reference_summary(files):
    columns = defaultdict(list)
    row_counts = defaultdict(int)
    for file in files:
        header, *rows = parse_csv_rows(file["body"]) or [[""]]
        if all(header) and len(set(header)) == len(header):
            valid_rows = [row for row in rows if len(row) == len(header)]
            row_counts[file["dataset"]] += len(valid_rows)
            for index, name in enumerate(header):
                columns[file["dataset"], name] += [
                    row[index] for row in valid_rows if row[index] not in MISSING_TOKENS
                ]
    for key, cells in columns.items():
        dtype, values = infer_and_cast(cells)
        total = (
            pytest.approx(sum(map(len, values) if dtype == "string" else values))
            if values
            else None
        )
        yield key, (
            dtype,
            len(values),
            row_counts[key[0]] - len(values),
            len(set(values)),
            total,
        )


def test_load_infers_types_from_all_values_and_quarantines_rejects(
    spark, small_dir, tmp_path
):
    edge_cases = [
        {"file_id": -index, "dataset": dataset, "body": body}
        for index, (dataset, body) in enumerate(EDGE_CASE_FILES, 1)
    ]
    files = [*records(small_dir, "csv_files"), *edge_cases]
    actual = csv_inferred_load(
        spark, write_table(tmp_path, "csv_files", files), str(tmp_path / "out")
    ).collect()
    assert {row[:2]: row[2:] for row in actual} == dict(reference_summary(files))
    loaded_pdf, rejected_pdf = (
        pd.read_parquet(*tmp_path.glob(f"out/*/{name}/*"))
        for name in ("tables/odd", "refused")
    )
    assert loaded_pdf.set_index("id").note["007"] == 'two\r\nlines, "quoted"' and {
        "flag",
        "Flag~2",
    } <= set(loaded_pdf)
    reasons = (
        rejected_pdf[rejected_pdf.file_id < 0]
        .sort_values("file_id", ascending=False)
        .reason.tolist()
    )
    assert reasons == [
        "wrong_cell_count",
        "repeated_name",
        "empty_name",
        "empty",
        "empty",
    ]


def test_inference_keeps_zero_padded_ids_as_strings_and_includes_last_row(
    spark, tmp_path
):
    lines = [
        f"{number:04},{number},{number},N/A,True,{number}" for number in range(3000)
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join(["id,count,price,gap,sold,odd.one", *lines, "9999,NA,2.5,,false,12E"])
    )
    df = read_schemaless_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
        "boolean",
        "string",
    ]
    assert (
        df.where("price = 7").collect() == [("0007", 7, 7.0, None, True, "7")]
        and df.columns[-1] == "odd.one"
    )
