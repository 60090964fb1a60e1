"""Serialization of arbitrarily wide CSV files with one named 0/1 column per feature.

Rows are sparse: ``slots`` holds the indices of the features set to 1. CSV lines are encoded from and decoded to
these indices, so the query plan stays the same size regardless of the number of features.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    from_csv,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from tabloom.functions.sql_text import disambiguate_column_names
from tabloom.session import create_local_dataframe
from tabloom.sources.csv_files import CSV_OPTIONS

# Records end in CRLF, per RFC 4180. Newlines inside a field or column name are normalized to LF.
RECORD_DELIMITER = "\r\n"
EMBEDDED_NEWLINE_PATTERN = "\r+\n"

CELL_OPTIONS = {
    name: str(value) for name, value in CSV_OPTIONS.items() if name != "header"
} | {"lineSep": "\n"}


def _cells(slots_col: str, width: int) -> str:
    """Return SQL that encodes ascending feature indices as a dense string such as ',0,1,0'."""
    zero_runs = f"zip_with(array_prepend({slots_col}, -1), array_append({slots_col}, {width}), (a, b) -> repeat(',0', b - a - 1))"
    return f"array_join({zero_runs}, ',1')"


def _slots(cells_col: str) -> str:
    """Return SQL that inverts ``_cells`` by splitting on '1' and accumulating the run lengths into indices."""
    merge_fn = "(found, run) -> array_append(found, element_at(found, -1) + int((length(run) + 1) / 2))"
    return f"aggregate(split({cells_col}, '1'), array(-1), {merge_fn}, found -> slice(found, 2, size(found) - 2))"


@dataclass(frozen=True)
class FlagMatrixLayout:
    """Layout of a flag matrix file: the ``leading`` columns, the number of 0/1 columns after them, and the header."""

    leading: StructType
    width: int
    header: str

    @classmethod
    def of(
        cls, df: DataFrame, leading_cols: Sequence[str], features_df: DataFrame
    ) -> FlagMatrixLayout:
        """Build a layout from ``leading_cols`` of ``df`` and the ``slot``-to-``feature`` mapping in ``features_df``."""
        # The header is a single line, so this is the one place where feature names must be collected to the driver.
        feature_names = features_df.toArrow().sort_by("slot")["feature"].to_pylist()
        buffer = io.StringIO()
        column_names = [
            re.sub(EMBEDDED_NEWLINE_PATTERN, "\n", name)
            for name in (*leading_cols, *feature_names)
        ]
        csv.writer(buffer).writerow(disambiguate_column_names(column_names))
        return cls(
            df.select(*leading_cols).schema.toNullable(),
            len(feature_names),
            buffer.getvalue().removesuffix(RECORD_DELIMITER),
        )

    def _header(self, df: DataFrame) -> Column:
        return create_local_dataframe(
            df.sparkSession, [(self.header,)], "header string"
        ).scalar()

    def lines(self, df: DataFrame) -> DataFrame:
        """Serialize rows to CSV lines, prepending the header to the first row of each partition (output file)."""
        leading_csv = regexp_replace(
            to_csv(struct(*self.leading.names), CELL_OPTIONS),
            EMBEDDED_NEWLINE_PATTERN,
            "\n",
        )
        # The lower 33 bits of monotonically_increasing_id are the row's index within its partition.
        is_first = monotonically_increasing_id() % (1 << 33) == 0
        record = concat(leading_csv, expr(_cells("slots", self.width)))
        return df.select(
            concat_ws(RECORD_DELIMITER, when(is_first, self._header(df)), record).alias(
                "value"
            )
        )

    def rows(self, lines_df: DataFrame) -> DataFrame:
        """Parse the output of ``lines``, preserving any other columns. A flag other than 0 or 1 fails the job."""
        other_cols = lines_df.drop("value").columns
        flags_length = 2 * self.width
        leading_struct = from_csv(
            expr(f"left(value, length(value) - {flags_length})"),
            self.leading.toDDL(),
            CELL_OPTIONS,
        )
        is_valid = f"cells = {_cells('slots', self.width)}"
        return (
            lines_df.where(col("value") != self._header(lines_df))
            .select(
                *other_cols,
                leading_struct.alias("leading"),
                expr(f"right(value, {flags_length}) AS cells"),
            )
            .withColumn("slots", expr(_slots("cells")))
            .selectExpr(
                "`leading`.*",
                *other_cols,
                f"IF({is_valid}, slots, raise_error('a cell is not 0 or 1')) AS slots",
            )
        )
