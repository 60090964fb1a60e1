"""License notice detection using a positional inverted index of the highest-IDF words in each key phrase."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabloom.llm.corpus import (
    broadcast,
    map_batches,
    temp_column_name,
    make_text_udf,
    text_or_empty,
)
from tabloom.llm.words import LETTERS_AND_DIGITS, HashIndex, RaggedArray, TokenizedTexts

SCAN_SCHEMA = "struct<n_words: long, licenses: array<struct<label: string, word: long, score: double>>>"


@dataclass(frozen=True)
class LicenseTemplate:
    """Standard text of a license notice. Key phrases in square brackets are required; the rest only affects the score."""

    label: str
    wording: str


FAMILY_PHRASES = (
    LicenseTemplate("cc-by", "[CC BY]"),
    LicenseTemplate("gpl", "[General Public License]"),
    LicenseTemplate("reserved", "[All rights reserved]"),
)

# Standard notices and opening sentences of common public licenses.
NOTICES = (
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are permitted",
    ),
    LicenseTemplate("cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
    LicenseTemplate("cc-by-nd", "Licensed under [CC BY-ND] 4.0"),
    LicenseTemplate("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    LicenseTemplate("agpl", "licensed under the [GNU Affero General Public License]"),
    LicenseTemplate(
        "gpl-2.0", "licensed under the [GNU General Public License], [version 2]"
    ),
    LicenseTemplate(
        "gpl-3.0", "licensed under the [GNU General Public License], [version 3]"
    ),
    LicenseTemplate("lgpl", "licensed under the [GNU Lesser General Public License]"),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software [for any purpose]",
    ),
    LicenseTemplate("mit", "Released under the [MIT License]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy]",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = FAMILY_PHRASES + NOTICES


def _word_hashes(texts: pa.Array) -> RaggedArray:
    return TokenizedTexts.of(pc.ascii_lower(texts), LETTERS_AND_DIGITS).hashes()


class _KeyPhrase(NamedTuple):
    template: int
    position: int
    words: np.ndarray


class LicenseIndex:
    """Inverted index from the highest-IDF words of each key phrase to their positions in the templates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        idf: dict[int, float],
        rare_words: int,
        slack: int,
    ):
        self._labels = [template.label for template in templates]
        self._slack = slack
        self._phrases: list[_KeyPhrase] = []
        self._mandatory: list[range] = []
        self._weighted: list[list[tuple[int, float]]] = []
        for template_id, template in enumerate(templates):
            parts = _word_hashes(
                pa.array(template.wording.replace("]", "[").split("["))
            )
            phrases = [
                _KeyPhrase(template_id, parts.bounds[i], parts[i])
                for i in range(1, len(parts), 2)
            ]
            if not phrases or not all(len(phrase.words) for phrase in phrases):
                raise ValueError(
                    f"the template of {template.label} needs key phrases with words in them"
                )
            self._mandatory.append(
                range(len(self._phrases), len(self._phrases) + len(phrases))
            )
            self._phrases += phrases
            self._weighted.append([(word, idf[word]) for word in parts.values.tolist()])
        entries = [
            (phrase_id, offset)
            for phrase_id, phrase in enumerate(self._phrases)
            for offset in np.argsort(
                [-idf[word] for word in phrase.words.tolist()], kind="stable"
            )[:rare_words]
        ]
        self._posted_phrases, self._posted_offsets = np.array(entries).T
        self._postings = HashIndex(
            np.array(
                [
                    self._phrases[phrase_id].words[offset]
                    for phrase_id, offset in entries
                ]
            )
        )

    def _phrase_places(self, words: RaggedArray) -> dict[tuple[int, int], list[int]]:
        """Map each matching (text, phrase) pair to the implied template start positions, in ascending order."""
        positions, postings = self._postings.find(words.values)
        starts = positions - self._posted_offsets[postings]
        keys, hit_counts = np.unique(
            starts * len(self._phrases) + self._posted_phrases[postings],
            return_counts=True,
        )
        starts, phrase_ids = np.divmod(keys, len(self._phrases))
        is_candidate = (hit_counts == np.bincount(self._posted_phrases)[phrase_ids]) & (
            starts >= 0
        )
        matches = defaultdict(list)
        for start, phrase_id, row in zip(
            starts[is_candidate],
            phrase_ids[is_candidate],
            words.owners_of(starts[is_candidate]),
        ):
            phrase = self._phrases[phrase_id]
            offset = start - words.bounds[row]
            if np.array_equal(
                words[row][offset : offset + len(phrase.words)], phrase.words
            ):
                matches[row, phrase_id].append(offset - phrase.position)
        return matches

    def _is_near(self, positions: Sequence[int], start: int) -> bool:
        return bisect_left(positions, start - self._slack) < bisect_left(
            positions, start + self._slack + 1
        )

    def _notices(self, words: RaggedArray) -> Iterator[tuple[int, int, str, float]]:
        matches = self._phrase_places(words)
        for (row, phrase_id), starts in matches.items():
            template_id, position, _ = self._phrases[phrase_id]
            first_id, *other_ids = self._mandatory[template_id]
            word_weights = self._weighted[template_id]
            for start in starts if phrase_id == first_id else ():
                if all(
                    self._is_near(matches.get((row, other_id), ()), start)
                    for other_id in other_ids
                ):
                    window = words[row][
                        max(start - self._slack, 0) : start
                        + len(word_weights)
                        + self._slack
                    ]
                    window_words = set(window.tolist())
                    matched_weight = sum(
                        weight for word, weight in word_weights if word in window_words
                    )
                    yield row, start + position, self._labels[
                        template_id
                    ], matched_weight / sum(w for _, w in word_weights)

    def scan(self, texts: pa.Array) -> list[tuple[int, list]]:
        """Return the word count and the license notices of each text."""
        words = _word_hashes(texts)
        results = [(size, []) for size in words.sizes().tolist()]
        for row, position, label, score in sorted(self._notices(words)):
            results[row][1].append((label, position, score))
        return results


def compute_word_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[int, float]:
    """Return the inverse document frequency over ``docs`` of each template word, keyed by word hash."""
    vocabulary = np.unique(
        _word_hashes(pa.array([template.wording for template in templates])).values
    )
    vocabulary_index = HashIndex(vocabulary)

    def count_doc_frequencies(batch: pa.RecordBatch) -> list[np.ndarray]:
        words = _word_hashes(batch["text"])
        positions, slots = vocabulary_index.find(words.values)
        present_slots = np.unique(
            words.owners_of(positions) * len(vocabulary) + slots
        ) % len(vocabulary)
        # The extra slot at the end holds the document count.
        counts = np.append(
            np.bincount(present_slots, minlength=len(vocabulary)), len(words)
        )
        return [np.arange(len(counts)), counts]

    partial_counts = map_batches(
        docs.select(text_or_empty().alias("text")),
        count_doc_frequencies,
        "slot int, docs long",
    )
    totals = np.ones(len(vocabulary) + 1)
    for slot, doc_count in partial_counts.groupBy("slot").sum("docs").collect():
        totals[slot] += doc_count
    return dict(
        zip(vocabulary.tolist(), (1 + np.log(totals[-1] / totals[:-1])).tolist())
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    rare_words: int = 2,
    slack: int = 10,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the ``label``, ``word`` and ``score`` of each notice, ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Only the ``rare_words``
    highest-IDF words of each key phrase are indexed. Wherever their postings align, the full phrase is compared, so
    there are no false negatives. A notice matches if each of its key phrases is within ``slack`` words of its expected
    position. ``word`` is the zero-based position of the first key phrase, and ``score`` is the IDF-weighted fraction
    of the template's words found around the match.

    Null and empty texts have no words or notices. Rows are scanned independently, and text is never shuffled or
    truncated. Empty input produces empty output, and added columns replace existing columns of the same name.
    """
    index = broadcast(
        docs.sparkSession,
        LicenseIndex(templates, compute_word_idf(docs, templates), rare_words, slack),
    )
    scan_col = temp_column_name("scan")
    scanned = docs.withColumn(
        scan_col,
        make_text_udf(lambda texts: index().scan(texts), SCAN_SCHEMA)(text_or_empty()),
    )
    return scanned.withColumns(
        {name: col(scan_col)[name] for name in ("n_words", "licenses")}
    ).drop(scan_col)
