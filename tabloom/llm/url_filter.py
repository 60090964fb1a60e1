"""URL filtering with block and allow rules stored in a Bloom filter cascade, which avoids joining pages to rules.

A URL's host and parent domains are probed first, and its path prefixes only for the domains that have rules. The cost
per URL therefore depends on its length, not on the number of rules.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    least,
    left,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from tabloom.llm.bloom_cascade import BloomCascade, hash_key
from tabloom.llm.corpus import temp_column_name
from tabloom.session import collect_bounded

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

VERDICTS = ("allow", "block")

MAX_DISTINCT_LENGTHS = 100_000


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _rule_lengths_up_to(
    max_length: Column, rules: DataFrame, rule_length: Column
) -> Column:
    """Return the distinct values of ``rule_length`` in ``rules`` that do not exceed a row's ``max_length``."""
    lengths = [
        value
        for (value,) in collect_bounded(
            rules.select(rule_length).distinct(), MAX_DISTINCT_LENGTHS, "sizes of rules"
        )
    ]
    return F.filter(
        sequence(lit(0), least(max_length, lit(max(lengths, default=0)))),
        lambda value: value.isin(lengths),
    )


def _with_matching_hosts(
    pages: DataFrame, rules: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the page's ``host`` and parent domains, filtered by a Bloom cascade to those with rules."""
    host = col("host")
    num_labels = size(split("host", r"\."))
    label_counts = _rule_lengths_up_to(num_labels, rules, num_labels)
    is_listed_col = temp_column_name("listed")
    domains = transform(
        label_counts,
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
    pages = pages.withColumn(output_col, domains)
    keys = transform(output_col, lambda domain: hash_key(domain))
    cascade = BloomCascade.build(
        rules.select(hash_key(host).alias("key")),
        pages.select(explode(keys).alias("key")),
    )
    probed_df = pages.withColumn(
        is_listed_col, cascade.contains_each(pages.sparkSession, keys)
    )
    return probed_df.withColumn(
        output_col, array_compact(zip_with(is_listed_col, output_col, when))
    ).drop(is_listed_col)


def _candidate_rules(hosts_col: str, rules: DataFrame) -> Column:
    """Enumerate the rules that could match a row's hosts and ``path``, using only path lengths found in ``rules``."""
    prefixes = transform(
        _rule_lengths_up_to(F.length("path"), rules, F.length("path")),
        lambda length: left("path", length),
    )

    def expand_verdicts(host: Column, path: Column) -> Column:
        return array(
            *(
                struct(host.alias("host"), path.alias("path"), lit(v).alias("verdict"))
                for v in VERDICTS
            )
        )

    def expand_host(host: Column) -> Column:
        return flatten(transform(prefixes, lambda path: expand_verdicts(host, path)))

    return flatten(transform(hosts_col, expand_host))


def _keys(candidates: Column) -> Column:
    return transform(
        candidates, lambda rule: hash_key(rule.host, rule.path, rule.verdict)
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` (or null) and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``, which is ``allow`` or ``block``; other rows are ignored, and a
    null path is treated as empty. A rule matches URLs on its host or any subdomain whose path starts with the rule's
    path. Precedence goes to the longest rule, then the longer host, then ``block``. Unmatched URLs get ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the path continues to ``?``
    or ``#``. Both are empty for a null URL or one without ``://``. Rows are evaluated independently.
    URLs are never truncated, empty input gives empty output, and existing columns with the same names are overwritten.
    """
    rules = rules.where("host IS NOT NULL AND verdict IN ('allow', 'block')").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    candidates_col = temp_column_name("fitting")
    is_listed_col = temp_column_name("listed")
    best_col = temp_column_name("best")
    hosts_df = _with_matching_hosts(
        pages.withColumns({"host": _ascii_lower(host), "path": path}),
        rules,
        candidates_col,
    )
    candidates_df = hosts_df.withColumn(
        candidates_col, _candidate_rules(candidates_col, rules)
    )
    cascade = BloomCascade.build(
        rules.select(hash_key(*map(col, rules.columns)).alias("key")),
        candidates_df.select(explode(_keys(col(candidates_col))).alias("key")),
    )

    def rank_rule(rule: Column, is_listed: Column) -> Column:
        rule_text = concat(rule.host, rule.path)
        sort_keys = (
            F.length(rule_text),
            F.length(rule.host),
            rule.verdict.alias("verdict"),
            rule_text.alias("rule"),
        )
        return when(is_listed, struct(*sort_keys))

    return (
        candidates_df.withColumn(
            is_listed_col,
            cascade.contains_each(pages.sparkSession, _keys(col(candidates_col))),
        )
        .withColumn(
            best_col, array_max(zip_with(candidates_col, is_listed_col, rank_rule))
        )
        .withColumns(
            {
                "rule": col(best_col).rule,
                "verdict": coalesce(col(best_col).verdict, lit(default)),
            }
        )
        .drop(candidates_col, is_listed_col, best_col)
    )
