"""Reference parser for delivered files, built on Python's ``csv`` module and used to verify the Spark loaders."""

import csv
import io
import re

from tabloom.plans.deliveries.loads import DATASET_SCHEMAS
from tabloom.sources.csv_files import MISSING_TOKENS


def parse_csv_rows(body: str | None) -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(body or "", newline="")) if row]


def _cast_cell(cell: str, data_type: str):
    if cell in MISSING_TOKENS:
        return None
    if data_type == "string":
        return cell
    if data_type == "boolean" and cell.lower() in ("true", "false"):
        return cell.lower() == "true"
    if data_type == "double" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell):
        return float(cell)
    if (
        data_type.endswith("int")
        and re.fullmatch(r"-?[0-9]+", cell)
        and abs(int(cell)) < 2 ** (31 if data_type == "int" else 63)
    ):
        return int(cell)
    raise ValueError(cell)


def expected_accepted_records(
    files: list[dict], dataset: str, required_columns=()
) -> list[dict]:
    """Return the typed records that a loader should accept, with their ``file_id``, in the order of ``files``."""
    schema, accepted = DATASET_SCHEMAS[dataset], []
    for file in files:
        rows = parse_csv_rows(file["body"])
        if file["dataset"] != dataset or rows[:1] != [list(schema)]:
            continue
        for cells in rows[1:]:
            try:
                record = {
                    name: _cast_cell(cell, data_type)
                    for cell, (name, data_type) in zip(
                        cells, schema.items(), strict=True
                    )
                }
            except ValueError:
                continue
            if all(record[name] is not None for name in required_columns):
                accepted.append({**record, "file_id": file["file_id"]})
    return accepted
