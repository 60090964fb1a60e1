"""Tests that lookup joins return the same rows whether or not the table is small enough to broadcast."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tabloom.operators import lookup
from tabloom.plans.catalogue.feature_table import catalogue_feature_table
from tabloom.session import create_local_dataframe


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 10)


@pytest.fixture
def sides(spark):
    skewed_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END AS k"
    )
    return skewed_df, create_local_dataframe(
        spark,
        [(1, "hot"), (None, "null"), (5, "cold"), (-1, "unused")],
        "k int, v string",
    )


@pytest.mark.parametrize(
    ("how", "size"),
    [("left", 3000), ("inner", 2001), ("left_semi", 2001), ("left_anti", 999)],
)
def test_salted_join_matches_broadcast_join(request, sides, how, size):
    broadcast_rows = lookup.attach(*sides, ["k"], how).collect()
    request.getfixturevalue("nothing_is_small")
    assert len(broadcast_rows) == size
    assert Counter(lookup.attach(*sides, ["k"], how).collect()) == Counter(
        broadcast_rows
    )


@pytest.mark.usefixtures("nothing_is_small", "many_partitions")
def test_salting_spreads_identical_hot_key_rows_across_partitions(sides):
    rows = (
        lookup.attach(*sides, ["k"])
        .select("k", spark_partition_id().alias("task"))
        .collect()
    )
    assert max(Counter(row.task for row in rows if row.k == 1).values()) < 300


def test_lookup_size_accounts_for_long_strings_and_arrays(spark):
    lookup_df = spark.range(10).selectExpr(
        "repeat('x', 1000) AS text", "array_repeat(repeat('y', 100), 10) AS list"
    )
    assert lookup.Lookup.of(lookup_df).size > 20_000


def test_large_lookup_supports_struct_join_key_with_non_nullable_fields(
    spark, nothing_is_small
):
    lookup_df = create_local_dataframe(
        spark, [({"id": 1}, "found")], "k struct<id: bigint>, v string"
    )
    assert (
        lookup.attach(
            spark.range(3).selectExpr("struct(id) AS k"), lookup_df, ["k"], "inner"
        )
        .first()
        .v
        == "found"
    )
