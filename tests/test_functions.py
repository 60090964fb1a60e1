"""Edge case tests for column expressions."""

import time

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import array, col, lit

from tabloom.functions import numeric, text
from tabloom.functions.sql_text import double_array_sql
from tabloom.operators import keywords
from tabloom.plans.vehicles.listings import (
    POWER_PATTERN,
    STRICT_LITRES_PATTERN,
    STRICT_POWER_PATTERN,
    clean_features,
)
from tabloom.session import create_local_dataframe

CASES = {
    "list order picks the keyword": (
        lambda x: text.first_keyword(x, ["shirt", "short", "dress"]),
        "string",
        {
            "Short-sleeved Shirt Dress": "shirt",
            "Sweatshirt": "shirt",
            "Candle": None,
            None: None,
        },
    ),
    "digits are joined": (
        text.digits_to_integer,
        "string",
        {
            "51,000 mi.": 51000,
            "-$10.50": 1050,
            "call": None,
            "9" * 19: None,
            "0" * 30 + "7": 7,
            "٣4": 4,
        },
    ),
    "hex colours": (
        lambda x: array(*text.hex_channels(x).values()),
        "string",
        {
            "FF8000": [255, 128, 0],
            "##000123": [0, 1, 35],
            "272628,FFFFFF": [39, 38, 40],
            "zz0000": [None] * 3,
        },
    ),
    "fields past the end are null": (
        lambda x: text.split_field(x, ".", 1),
        "string",
        {"a.b.c": "b", "a.": "", "a": None},
    ),
    "strip knows Unicode spaces": (
        text.strip,
        "string",
        {"  a b\r\n": "a b", " \t": ""},
    ),
    "words": (text.word_count, "string", {"a b  c": 3, " ": 0}),
    "flags are never null": (
        lambda x: text.equals_flag(x, "Yes"),
        "string",
        {"Yes": 1, "yes": 0, None: 0},
    ),
    "a miss recodes to null": (
        lambda x: text.recode(x, {"a": "A"}),
        "string",
        {"a": "A", "b": None, None: None},
    ),
    "only whole matches are cast": (
        lambda x: text.cast_matching(x, "[0-9]+", "int"),
        "string",
        {"12": 12, "12\n": None, " 12": None, "99999999999": None},
    ),
    "buckets round down exactly": (
        lambda x: numeric.floor_bucket(x, 100),
        "bigint",
        {
            -101: -2,
            -100: -1,
            -1: -1,
            99: 0,
            2**63 - 1: (2**63 - 1) // 100,
            -(2**63): -(2**63) // 100,
        },
    ),
    "years have four digits": (
        numeric.calendar_year,
        "int",
        {999: None, 1000: 1000, 9999: 9999, 10000: None},
    ),
    "sparse vectors": (
        lambda x: numeric.sparse_vector(4, array(x), array(lit(2.0))),
        "int",
        {3: SparseVector(4, [3], [2.0])},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    expression, input_type, expected = CASES[case]
    df = create_local_dataframe(
        spark, [(value,) for value in expected], f"x {input_type}"
    )
    assert dict(df.select("x", expression(col("x"))).collect()) == expected


def test_double_literals_round_trip_exactly(spark):
    values = [[0.1 + 0.2, -1e-300, None], [float("inf"), 5e22]]
    assert spark.sql(f"SELECT {double_array_sql(values)}").first()[0] == values


def test_transmission_matching_is_optionally_case_insensitive(spark):
    schema = "engine string, transmission string, fuel_type string, accident string, model_year int"
    listing_df = create_local_dataframe(
        spark, [(None, "6-Speed Automatic", None, None, 2020)], schema
    )
    assert [
        clean_features(listing_df, ignore_case).first().transmission_type
        for ignore_case in (False, True)
    ] == ["U", "Automatic"]


def test_categorize_handles_keyword_lists_above_inline_limit(spark, monkeypatch):
    names_df = create_local_dataframe(
        spark,
        [("Short Shirt",), ("SHORTS",), ("a",), ("",), (None,), ("Tie",), ("Tie",)],
        "name string",
    )
    keywords_df = create_local_dataframe(
        spark,
        [(2, "short"), (1, "shirt"), (3, "tie"), (9, "shirt")],
        "keyword_no bigint, keyword string",
    )
    monkeypatch.setattr(keywords, "INLINE_KEYWORDS", 2)
    actual = keywords.categorize(
        names_df, "name", keywords_df, "category", "Other"
    ).collect()
    assert len(actual) == 7
    assert dict(actual) == {
        "Short Shirt": "shirt",
        "SHORTS": "short",
        "a": "Other",
        "": "Other",
        None: "Other",
        "Tie": "tie",
    }


def test_engine_patterns_avoid_excessive_backtracking_on_long_digit_runs(spark):
    engines_df = spark.range(1).selectExpr(
        "concat(repeat('7', 100000 + id), ' 1.240.5HP 3.0L') AS engine"
    )
    extracted_cols = (
        text.extract_number(col("engine"), pattern, -1)
        for pattern in (POWER_PATTERN, STRICT_POWER_PATTERN, STRICT_LITRES_PATTERN)
    )
    start = time.monotonic()
    assert (
        engines_df.select(*extracted_cols).first() == (240.5, 240.5, 3.0)
        and time.monotonic() - start < 20
    )
