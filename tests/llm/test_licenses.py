"""Tests for license notice detection, checked against a naive word-by-word search."""

import random
import re

import pytest

from tabloom.llm import jobs
from tabloom.llm.licenses import LicenseTemplate, find_licenses, compute_word_idf
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    passthrough_columns_unchanged,
    documents,
    random_text,
    with_passthrough_columns,
    write_table,
)

LICENSE_PHRASES = {
    "cc-by": b"cc by",
    "gpl": b"general public license",
    "reserved": b"all rights reserved",
}


def report(doc_id, text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    matches = [
        (start, label)
        for label, phrase in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_occurrences_of_license_family_phrases(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "CC",
        "cc-",
        "by",
        "BY.",
        "General\nPublic",
        "license",
        "licenseé",
        "all_rights",
        "reserved",
        "x",
        "İ",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=rng.randrange(20))))
        for doc_id in range(400)
    ]
    rows += [
        (500, "ends in cc"),
        (501, "by starts"),
        (502, random_text(1, 300_000) + " All rights reserved"),
        *EDGE_CASE_ROWS,
    ]
    actual = jobs.license_labels(
        spark, write_table(tmp_path, "documents", rows)
    ).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        report(*row) for row in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in actual
    )


def test_match_requires_all_key_phrases_nearby_and_in_order(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "See the Apache License (that is, release 2.0).",
        f"Apache License {random_text(1, 30)} 2.0",
        "2.0 License Apache",
    ]
    actual = (
        find_licenses(
            with_passthrough_columns(documents(spark, enumerate(texts)), "licenses")
        )
        .orderBy("doc_id")
        .collect()
    )
    (exact,), (reworded,), far_apart, out_of_order = (row.licenses for row in actual)
    assert (
        exact == ("apache-2.0", 3, 1.0)
        and reworded.word == 2
        and 0.4 < reworded.score < 0.8
    )
    assert far_apart == out_of_order == [] and passthrough_columns_unchanged(actual)


def test_idf_uses_document_frequency(spark):
    docs_df = documents(spark, enumerate(["often rare rare rare", "often", "often"]))
    assert sorted(
        compute_word_idf(docs_df, [LicenseTemplate("x", "[often rare]")]).values()
    ) == pytest.approx([1, 1.693], abs=1e-3)


def test_handles_empty_input_and_rejects_template_without_key_phrases(spark):
    assert find_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrases"):
        find_licenses(documents(spark, []), [LicenseTemplate("vague", "no brackets")])
