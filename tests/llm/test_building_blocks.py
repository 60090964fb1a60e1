"""The in-task data structures, against plain Python."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabloom.llm.chosen_path import required_repetitions
from tabloom.llm.cuckoo import CuckooFilter
from tabloom.llm.suffix_automaton import SuffixAutomaton
from tabloom.llm.trigrams import MATCH_ALL, build_trigram_query
from tabloom.llm.words import HashIndex, TokenizedTexts, shingles

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.text("ab é\x00\n", max_size=40), max_size=6), st.integers(1, 4))
def test_shingles_hash_alike_exactly_when_their_words_agree(texts, width):
    split = [text.encode().split() for text in texts]
    runs = [
        [
            tuple(own[at : at + width])
            for at in range(max(len(own) - width + 1, bool(own)))
        ]
        for own in split
    ]
    hashed = shingles(TokenizedTexts.of(pa.array(texts, pa.string())), width)
    assert hashed.sizes().tolist() == [len(own) for own in runs]
    assert hashed.distinct().sizes().tolist() == [len(set(own)) for own in runs]
    flat = sum(runs, [])
    hashes = hashed.values.tolist()
    assert len(set(flat)) == len(set(hashes)) == len(set(zip(flat, hashes)))


def test_long_words_differ_in_any_byte():
    words = ["x" * at + "y" + "x" * (40 - at) for at in range(41)]
    assert len(set(TokenizedTexts.of(pa.array(words)).hashes().values)) == 41


def test_postings_return_every_equal_pair():
    probes, entries = HashIndex(np.array([7, 3, 7], np.uint64)).find(
        np.array([1, 7, 3, 7 + 2**40], np.uint64)
    )
    assert list(zip(probes, entries)) == [(1, 0), (1, 2), (2, 1)]


@hypothesis_settings
@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abcd", max_size=15),
    st.integers(1, 4),
)
def test_the_automaton_finds_the_longest_matches_and_their_first_passage(
    passages, text, width
):
    automaton = SuffixAutomaton()
    for number, passage in enumerate(passages):
        automaton.add(passage, (number,))
    for end, (length, _) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            size
            for size in range(end + 1)
            if text[end - size : end] in "|".join(passages)
        )
    spans = automaton.earlier_spans(text, (2,), width)
    earlier = [
        at
        for at in range(len(text) - width + 1)
        if text[at : at + width] in "|".join(passages[:2])
    ]
    assert [
        at for start, end in spans for at in range(start, end - width + 1)
    ] == earlier


def test_a_cuckoo_filter_grows_forgets_and_rarely_errs():
    digests = [hashlib.sha256(b"%d" % number).digest() for number in range(20_000)]
    members = CuckooFilter.holding(digests[:3500], buckets=1)
    assert members.buckets == 1024
    for digest in digests[:1000]:
        members.remove(digest)
    members = CuckooFilter(bytes(members))
    assert all(digest in members for digest in digests[1000:3500])
    assert sum(digest in members for digest in digests[:1000] + digests[3500:]) < 10


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


REGEX_FRAGMENTS = (
    r"a B ab abc [ab] [^a] c? (ab|ca) (abc)? (bca)+ b* . (a|) a{2,3} \b".split()
)


@settings(hypothesis_settings, max_examples=400)
@given(st.lists(st.sampled_from(REGEX_FRAGMENTS), min_size=1, max_size=7), st.data())
def test_a_trigram_query_never_rules_out_a_match(pieces, data):
    pattern = "".join(pieces)
    text = data.draw(st.from_regex(pattern.replace(r"\b", ""), alphabet="abcB "))
    assert not re.search(pattern, text) or matches_query(
        build_trigram_query(pattern), text
    )


def test_trigram_queries_are_selective():
    query = build_trigram_query(r"(?i)(token|api_?key)=\w+")
    assert [
        matches_query(query, text)
        for text in ("TOKEN=", "apikey=", "api_key=", "token", "key=")
    ] == [1, 1, 1, 0, 0]


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{32,}", "abc|d", "(abc)*", r"\p{Lu}abc", "[a-z&&[^b]]abc"]
)
def test_patterns_without_mandatory_trigrams_scan_everything(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_deeper_recursion_and_higher_recall_take_more_runs():
    assert required_repetitions(1.0, 9, 0.99) == 1
    assert required_repetitions(0.8, 1, 0.99) == 3
    assert (
        required_repetitions(0.8, 3, 0.99)
        < required_repetitions(0.8, 12, 0.99)
        < required_repetitions(0.8, 12, 0.9999)
    )
