"""Tests for URL filtering rules and the Bloom filter cascade. The URLs are synthetic test data."""

from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col

from tabloom.llm import bloom_cascade, jobs, sql
from tabloom.llm.bloom_cascade import BloomCascade, hash_key
from tabloom.llm.url_filter import apply_url_rules
from tabloom.session import create_local_dataframe
from tests.llm.support import (
    to_multiset,
    passthrough_columns_unchanged,
    run_sql,
    with_passthrough_columns,
    write_table,
)

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_verdicts_match_sql(spark, tmp_path, small_dir):
    hosts = [
        "net",
        "A.Example.NET",
        "notexample.net",
        "example.com",
        "x.org",
        "internet",
    ]
    hosts += ["example.net:80", "", "É.net"]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/a",
        "/de/x?y=/fr/",
        "/fr/#://a",
        "?/en/",
        "/fr/\n" + "x" * 50_000,
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)] + [
        None,
        "",
        "example.net/en/",
        "://net/",
    ]
    for data_dir in (
        write_table(tmp_path, "pages", enumerate(urls), PAGES_SCHEMA),
        small_dir,
    ):
        assert to_multiset(jobs.url_verdicts(spark, data_dir).collect()) == run_sql(
            sql.URL_VERDICTS_SQL, data_dir, "pages"
        )


def test_handles_rule_ties_nulls_and_duplicates_without_a_join(spark):
    rules = [
        ("A.test", None, "allow"),
        ("test", "/x", "block"),
        ("b.test", "/", "allow"),
        ("b.test", "/", "block"),
    ]
    rules += [(None, "/", "block"), ("c.test", "/", None)]
    pages = [
        (1, "s://a.test/x"),
        (None, "s://b.test/"),
        (None, "s://b.test/"),
        (1, "s://c.test/"),
    ]
    pages = with_passthrough_columns(
        create_local_dataframe(spark, pages, PAGES_SCHEMA), "host", "rule", "verdict"
    )
    verdicts_df = apply_url_rules(
        pages, create_local_dataframe(spark, rules, RULES_SCHEMA), default="block"
    )
    actual = verdicts_df.collect()
    assert to_multiset(actual, "rule", "verdict") == to_multiset(
        [("a.test", "allow"), *[("b.test/", "block")] * 2, (None, "block")]
    )
    assert (
        passthrough_columns_unchanged(actual)
        and "Join" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
    )


def test_candidate_key_count_stays_bounded_with_many_rule_shapes(spark, monkeypatch):
    universes = []

    def build_spy(members, universe):
        universes.append(universe)
        return BloomCascade.build(members, universe)

    monkeypatch.setattr(
        "tabloom.llm.url_filter.BloomCascade", SimpleNamespace(build=build_spy)
    )
    shapes = product(range(20), range(50))
    rules = [
        (
            "a." * depth + f"site{path_length % 7}",
            "/" * path_length,
            ("allow", "block")[path_length % 2],
        )
        for depth, path_length in shapes
    ]
    pages = [("a." * (i % 3) + f"site{i % 70}", "/" * (i % 11)) for i in range(700)]
    urls = create_local_dataframe(
        spark, enumerate(f"s://{host}{path}" for host, path in pages), PAGES_SCHEMA
    )
    for row in apply_url_rules(
        urls, create_local_dataframe(spark, rules, RULES_SCHEMA)
    ).collect():
        matching_rules = [
            rule
            for rule in rules
            if f".{row.host}".endswith(f".{rule[0]}") and row.path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0])),
            default=None,
        )
        assert (row.rule, row.verdict) == (
            (best_match[0] + best_match[1], best_match[2])
            if best_match
            else (None, "allow")
        )
    assert sum(keys.count() for keys in universes) < 5 * len(pages)


def test_empty_pages_and_empty_rules(spark):
    assert (
        apply_url_rules(
            create_local_dataframe(spark, [], PAGES_SCHEMA),
            create_local_dataframe(spark, jobs.URL_RULES, RULES_SCHEMA),
        ).collect()
        == []
    )
    verdicts_df = apply_url_rules(
        create_local_dataframe(spark, [(1, "s://a/b")], PAGES_SCHEMA),
        create_local_dataframe(spark, [], RULES_SCHEMA),
    )
    assert verdicts_df.collect() == [(1, "s://a/b", "a", "/b", None, "allow")]


def test_cascade_is_exact_on_its_universe_despite_filter_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom_cascade, "HASHES", 3)
    universe = spark.range(20_000).withColumn("key", hash_key(col("id")))
    members = universe.where("id % 40 = 0")
    cascade = BloomCascade.build(members, universe)
    assert len(cascade.levels) > 4
    actual = universe.select(
        "id", cascade.contains_each(spark, array("key"))[0].alias("listed")
    ).collect()
    assert all(row.listed == (row.id % 40 == 0) for row in actual)
    monkeypatch.setattr(bloom_cascade, "MAX_BYTES", 100)
    with pytest.raises(ValueError, match="split the list"):
        BloomCascade.build(members, universe)
