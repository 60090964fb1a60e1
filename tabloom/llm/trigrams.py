"""A trigram inverted index, and the Boolean trigram queries derived from regular expressions (Cox 2012).

Text is lower-cased before indexing, so one index serves patterns of either case. The index is only a prefilter:
candidate documents must still be matched against the pattern.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from itertools import groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sha2,
    shiftright,
    struct,
)

from tabloom.llm.corpus import text_or_empty

# A subpattern is tracked as an exact set of strings as long as it matches no more than this many.
MAX_EXACT_STRINGS = 8

# Java parses these as set operations or a character class, whereas Python parses them as literals.
JAVA_ONLY_SYNTAX = re.compile(r"&&|\[[^\]]*\[|\\v")


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over trigrams and subqueries: AND if ``needs_all`` is true, otherwise OR."""

    needs_all: bool
    terms: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())
UNINDEXED = TrigramQuery(True, frozenset([""]))


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in alternatives else TrigramQuery(False, alternatives)


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in known
    )


def _analyze_alternation(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(strings := set().union(*branches)) <= MAX_EXACT_STRINGS
    ):
        return strings
    return _any_of(map(_as_query, branches))


def _analyze_element(opcode, argument) -> set[str] | TrigramQuery:
    """Return the exact set of strings a regex element matches if it is small, otherwise a query they all satisfy."""
    match opcode:
        case syntax.LITERAL if argument < 128:
            return {chr(argument).lower()}
        case syntax.RANGE if argument[1] < 128:
            return {chr(code).lower() for code in range(argument[0], argument[1] + 1)}
        case syntax.IN:
            return _analyze_alternation(
                [_analyze_element(*member) for member in argument]
            )
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if min_repeats:
                return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
            return (
                _analyze_alternation([{""}, _analyze_sequence(body)])
                if max_repeats == 1
                else MATCH_ALL
            )
    return MATCH_ALL


def _analyze_sequence(elements: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Like ``_analyze_element``, but for a concatenation of elements."""
    required, strings = [], {""}
    for analysis in (_analyze_element(*element) for element in elements):
        if isinstance(analysis, TrigramQuery):
            required += [_as_query(strings), analysis]
            strings = {""}
        elif len(strings) * len(analysis) > MAX_EXACT_STRINGS:
            required.append(_as_query(strings))
            strings = analysis
        else:
            strings = {prefix + suffix for prefix in strings for suffix in analysis}
    return _all_of([*required, _as_query(strings)]) if required else strings


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every match satisfies: ``MATCH_ALL`` if no trigram is required or the syntax is Java-only."""
    if JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _slot() -> Column:
    """Return the document's posting slot. Documents that collide share postings, which only adds false positives."""
    return coalesce(col("doc_id").cast("long"), lit(0))


def posting_block() -> Column:
    """Return the number of the 64-id block that holds the document's postings."""
    return shiftright(_slot(), 6)


def posting_bit() -> Column:
    """Return the document's bit mask within the bitmaps of its block."""
    return call_function(
        "shiftleft", lit(1).cast("long"), _slot().bitwiseAND(63).cast("int")
    )


def _build_trie_pattern(strings: Iterable[str]) -> str:
    """Build a regex for equal-length strings that tests each common prefix only once."""
    branches = [
        re.escape(first_char)
        + _build_trie_pattern([text[1:] for text in group if text[1:]])
        for first_char, group in groupby(sorted(strings), lambda text: text[0])
    ]
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)


def _postings(docs: DataFrame, keys: Column) -> DataFrame:
    exploded_df = docs.select(posting_block(), posting_bit(), explode(keys)).toDF(
        "block", "bit", "trigram"
    )
    return exploded_df.groupBy("trigram", "block").agg(bit_or("bit").alias("bitmap"))


def _content_hash() -> Column:
    return sha2(text_or_empty(), 256)


def build_index(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``bitmap``) for all trigrams, or only for those in ``vocabulary``.

    A full index also has a posting for each document's content hash, to record which documents it covers.
    """
    pattern = "..."
    if vocabulary is not None:
        # A lookahead of three character classes rejects most positions before the alternation is tried.
        char_classes = "".join(
            f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in zip(*vocabulary)
        )
        pattern = f"(?={char_classes}){_build_trie_pattern(vocabulary)}"
    trigrams = array_distinct(
        regexp_extract_all(lower(text_or_empty()), lit(f"(?s)(?=({pattern}))"), 1)
    )
    return _postings(
        docs,
        array_append(trigrams, _content_hash()) if vocabulary is None else trigrams,
    )


def with_unindexed(index: DataFrame, docs: DataFrame) -> DataFrame:
    """Extend a stored index so that ``UNINDEXED`` matches the documents added or changed since it was built."""
    hashes_df = index.where("length(trigram) > 3").withColumnRenamed(
        "bitmap", "covered"
    )
    joined_df = _postings(docs, array(_content_hash())).join(
        hashes_df, ["trigram", "block"], "left"
    )
    unindexed_df = joined_df.groupBy("block").agg(
        expr("bit_or(bitmap & ~coalesce(covered, 0L)) AS bitmap")
    )
    return index.where("length(trigram) = 3").unionByName(
        unindexed_df.withColumn("trigram", lit(""))
    )


def search(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Evaluate queries per block. ``candidates`` holds one bitmap per query; blocks without candidates are dropped.

    Grouping by block avoids skew: even a trigram found in every document has its posting list spread across tasks.
    """

    def to_bitmap_sql(term: TrigramQuery | str) -> str:
        if isinstance(term, str):
            return f"coalesce(postings[string(X'{term.encode().hex()}')], 0L)"
        return f"({(' & ' if term.needs_all else ' | ').join(sorted(map(to_bitmap_sql, term.terms)))})"

    union_query = TrigramQuery(False, frozenset(queries.values()))
    blocks_df = (
        index.where(col("trigram").isin(sorted(union_query.trigrams())))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "bitmap"))).alias(
                "postings"
            )
        )
    )
    candidates = struct(
        *(expr(to_bitmap_sql(query)).alias(name) for name, query in queries.items())
    )
    return blocks_df.where(f"{to_bitmap_sql(union_query)} != 0").select(
        "block", candidates.alias("candidates")
    )
