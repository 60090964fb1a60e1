"""Secret scanning, using a trigram index to prefilter the rules evaluated for each document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    when,
)

from tabloom.llm import trigrams
from tabloom.llm.corpus import join_annotations, temp_column_name, text_or_empty
from tabloom.llm.spans import SpanRule, sort_spans, empty_spans

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""

GENERIC_RULES = (
    SpanRule(
        "assign",
        ASSIGNMENT_PATTERN,
        lambda value: length(regexp_extract(value, ASSIGNMENT_PATTERN, 2)) >= 8,
    ),
    SpanRule("access", r"AKIA[A-Z0-9]{12,}"),
    SpanRule("hex", r"[0-9a-f]{32,}"),
)

# Documented formats: PEM key headers, JWTs, bearer headers, passwords in URLs, and GitHub and Slack tokens.
FORMAT_RULES = (
    SpanRule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SpanRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SpanRule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    SpanRule("login", r"://[^\s:/@]++:[^\s/@]{4,}+@"),
    SpanRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SpanRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SpanRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``spans`` of detected secrets, sorted by start offset, then by rule order. Uses only native expressions.

    Each rule runs on the documents that match its trigram query, or on all documents if it has no required trigram.
    ``index`` may be a materialized ``trigrams.build_index(docs)``, which works with any rules; by default, an index is
    built for only the trigrams these rules query. Documents that are missing from a supplied index, or whose text has
    changed since indexing, are matched against every rule, so a stale index is slower but causes no false negatives.

    Null and empty texts have no spans. Each row is matched independently on its full text, even if IDs are null or
    duplicated. Empty input produces empty output, and an existing ``spans`` column is replaced.
    """
    queries = {
        f"rule_{i}": trigrams.build_trigram_query(rule.pattern)
        for i, rule in enumerate(rules)
    }
    selective_queries = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }
    candidates_col = temp_column_name("candidates")
    is_unindexed = lit(False)

    def is_candidate(name: str) -> Column:
        return coalesce(
            col(candidates_col)[name].bitwiseAND(trigrams.posting_bit()) != 0,
            lit(False),
        )

    if selective_queries:
        if index is None:
            index = trigrams.build_index(
                docs,
                set().union(
                    *(query.trigrams() for query in selective_queries.values())
                ),
            )
        else:
            index = trigrams.with_unindexed(index, docs)
            selective_queries["unindexed"], is_unindexed = (
                trigrams.UNINDEXED,
                is_candidate("unindexed"),
            )
        candidate_blocks = trigrams.search(index, selective_queries).withColumnRenamed(
            "candidates", candidates_col
        )
        docs = join_annotations(
            docs, candidate_blocks, {"block": trigrams.posting_block()}
        )
    span_arrays = [empty_spans()]
    for name, rule in zip(queries, rules):
        spans = rule.spans(text_or_empty())
        if name in selective_queries:
            spans = when(is_candidate(name) | is_unindexed, spans).otherwise(
                empty_spans()
            )
        span_arrays.append(spans)
    return docs.withColumn("spans", sort_spans(concat(*span_arrays))).drop(
        candidates_col
    )
