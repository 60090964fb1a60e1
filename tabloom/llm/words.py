"""NumPy-based tokenization, shingling and MinHash for Arrow text columns. Intended to run on executors."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _byte_class(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")

# The Latin-1, general and CJK punctuation blocks of Unicode.
UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood 2014).
GOLDEN = 0x9E3779B97F4A7C15
MIX_A = 0xBF58476D1CE4E5B9
MIX_B = 0x94D049BB133111EB

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to unsigned 64-bit hashes."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN
    for shift, multiplier in ((30, MIX_A), (27, MIX_B)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs ``(i, 0)`` to ``(i, counts[i] - 1)`` for every ``i``, as two arrays."""
    row_ids = np.repeat(np.arange(len(counts)), counts)
    return row_ids, np.arange(len(row_ids)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists stored in one flat array: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the list that contains each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def owners_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def take(self, indexes: np.ndarray) -> RaggedArray:
        sizes = self.sizes()[indexes]
        row_ids, offsets = expand_counts(sizes)
        return RaggedArray.of_sizes(
            self.values[self.bounds[indexes][row_ids] + offsets], sizes
        )

    def distinct(self) -> RaggedArray:
        """Return a copy with each list sorted and deduplicated."""
        values = np.concatenate(
            [self.values[:0], *(np.sort(self[index]) for index in range(len(self)))]
        )
        row_ids = self.owners()
        is_first = np.ones(len(values), bool)
        is_first[1:] = (values[1:] != values[:-1]) | (row_ids[1:] != row_ids[:-1])
        return RaggedArray.of_sizes(
            values[is_first], np.bincount(row_ids[is_first], minlength=len(self))
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch: word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` delimits each text's words."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_chars: bytes = NOT_SPACE) -> TokenizedTexts:
        """Split texts into maximal runs of ``word_chars``. The texts must not be null."""
        encoded = texts.cast(pa.large_binary())
        # Spaces separate the texts and pad the buffer, so that an eight-byte read at the last word stays in bounds.
        data = b" ".join([b"", *encoded.to_pylist(), b" " * 8])
        in_word = np.frombuffer(data.translate(word_chars), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_ends = np.cumsum(pc.binary_length(encoded).to_numpy() + 1)
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, np.concatenate([[0], text_ends])),
        )

    def stems(self, length: int) -> TokenizedTexts:
        """Return the first ``length`` bytes of each word longer than ``length``, dropping all other words."""
        long_word_ids = np.flatnonzero(self.ends - self.starts > length)
        starts = self.starts[long_word_ids]
        return TokenizedTexts(
            self.data,
            starts,
            starts + length,
            np.searchsorted(long_word_ids, self.bounds),
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_ids = np.flatnonzero(lengths > 8)
        row_ids, chunk_ids = expand_counts((lengths[long_word_ids] - 1) // 8)
        word_ids = long_word_ids[row_ids]
        offsets = 8 * (chunk_ids + 1)
        chunks = (
            uint64_view[self.starts[word_ids] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        np.add.at(hashes, word_ids, mix64(chunks ^ mix64(offsets)))
        return RaggedArray(hashes, self.bounds)


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lower-cased words, treating punctuation as a separator."""
    return TokenizedTexts.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), UNICODE_PUNCTUATION, " "),
        LETTERS_AND_DIGITS,
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)


def shingles(words: TokenizedTexts, width: int) -> RaggedArray:
    """Hash each text's ``width``-word shingles, in order. A shorter text has one shingle, or none if it has no words."""
    hashes = words.hashes()
    sizes, padding = hashes.sizes(), width - 1
    padded = np.zeros(len(hashes.values) + padding * len(hashes), np.uint64)
    padded[np.arange(len(hashes.values)) + padding * hashes.owners()] = hashes.values
    counts = np.maximum(sizes - padding, np.minimum(sizes, 1))
    row_ids, offsets = expand_counts(counts)
    return RaggedArray.of_sizes(
        rolling_hashes(padded, width)[
            hashes.bounds[row_ids] + padding * row_ids + offsets
        ],
        counts,
    )


def permutation_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each of which defines a permutation of the 32-bit hashes."""
    return mix64(np.arange(count)).astype(np.uint32) | 1


def minhash_signatures(sets: RaggedArray, num_hashes: int) -> np.ndarray:
    """Return a matrix with ``num_hashes`` MinHash values per set. Every set must be non-empty."""
    members = sets.values.astype(np.uint32)
    return np.column_stack(
        [
            np.minimum.reduceat(members * factor, sets.bounds[:-1])
            for factor in permutation_multipliers(num_hashes)
        ]
    )


class HashIndex:
    """An index of hashes, duplicates allowed, optimized for bulk lookups in which most probes miss."""

    def __init__(self, keys: np.ndarray):
        self._entries = np.argsort(keys, kind="stable")
        self._keys = keys[self._entries]
        self._mask = (1 << min(len(keys).bit_length() + 8, 26)) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[keys & self._mask] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matching pairs as probe indexes (ascending) and key indexes."""
        candidates = np.flatnonzero(self._occupied[probes.view(np.int64) & self._mask])
        starts, ends = (
            np.searchsorted(self._keys, probes[candidates], side)
            for side in ("left", "right")
        )
        hits, offsets = expand_counts(ends - starts)
        return candidates[hits], self._entries[starts[hits] + offsets]
