"""Exact substring deduplication: remove word sequences that occur earlier in the corpus, using suffix automata.

The corpus is matched against itself, and comparing all of it with every shard would take quadratic time. Texts are
therefore split into passages: runs of sliding windows that share an anchor, the minimum n-gram hash in the window (a
minimizer, Roberts et al. 2004). Identical windows have identical anchors, so a passage with a unique anchor can be
skipped, and any other is matched only against its anchor's reference shard. Hashes are used only for partitioning;
the automata compute matching statistics on the actual words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    get,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tabloom.llm import corpus
from tabloom.llm.shelf import DocumentStore
from tabloom.llm.suffix_automaton import SuffixAutomaton
from tabloom.llm.words import TokenizedTexts, expand_counts, rolling_hashes
from tabloom.operators.lookup import Lookup
from tabloom.session import materialize

# Broadcast the reference if it is within both limits. Otherwise shard it and shuffle the passages to their shards.
BROADCAST_PASSAGES = 20_000
BROADCAST_BYTES = 8 << 20

SHARD_PASSAGES = 256

# Anchors with more passages than this are salted across several shards to limit skew.
HOT_PASSAGES = 2048

ORIGIN = ("unnamed", "doc_id", "text_hash", "start")
MATCHES = "doc_id long, text_hash int, start int, end int, words binary"


def _split_passages(words: TokenizedTexts, min_words: int) -> tuple[np.ndarray, ...]:
    """Return each passage's text index, start word, length and anchor. No passage contains the same window twice."""
    hashes = words.hashes()
    ngram_size = max(1, 2 * min_words // 5)
    ngrams = rolling_hashes(hashes.values, ngram_size)
    n_ngrams = min_words - ngram_size + 1
    min_hashes = ngrams[n_ngrams - 1 :].copy()
    for offset in range(n_ngrams - 1):
        np.minimum(
            min_hashes, ngrams[offset : offset + len(min_hashes)], out=min_hashes
        )
    rows, starts = expand_counts(np.maximum(hashes.sizes() - min_words + 1, 0))
    windows = hashes.bounds[rows] + starts
    anchors = min_hashes[windows]
    splits = np.flatnonzero(
        (starts == 0)
        | (anchors != np.roll(anchors, 1))
        | (anchors == ngrams[windows + n_ngrams - 1])
    )
    lengths = np.diff(splits, append=len(windows)) + min_words - 1
    return rows[splits], starts[splits], lengths, anchors[splits].view(np.int64)


def _select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.select(
        *corpus.alias_columns(corpus.document_key()),
        corpus.text_or_empty().alias("text"),
        *extra_cols,
    )


def _compute_anchors(texts: DataFrame, min_words: int) -> DataFrame:
    """Return one row per passage with its index in the document (``number``) and its ``anchor``."""

    def compute_batch(batch: pa.RecordBatch) -> list:
        rows, _, _, anchors = _split_passages(
            TokenizedTexts.of(batch["text"]), min_words
        )
        return [
            batch["doc_id"].take(rows),
            batch["text_hash"].take(rows),
            expand_counts(np.bincount(rows))[1],
            anchors,
        ]

    return corpus.map_batches(
        texts, compute_batch, "doc_id long, text_hash int, number int, anchor long"
    )


def _consecutive_runs(
    items: Column, is_adjacent: Callable[[Column, Column], Column]
) -> Column:
    """Return the ``first`` and ``last`` item of each maximal run whose consecutive items satisfy ``is_adjacent``."""
    first = F.filter(
        items,
        lambda item, index: ~is_adjacent(get(items, index - 1), item).eqNullSafe(True),
    )
    last = F.filter(
        items,
        lambda item, index: ~is_adjacent(item, get(items, index + 1)).eqNullSafe(True),
    )
    return arrays_zip(first.alias("first"), last.alias("last"))


def _fetch_passages(
    doc_store: DocumentStore, locations: DataFrame, min_words: int
) -> DataFrame:
    """Fetch the words of the passages at ``locations``, which are run-length encoded to keep the join small."""

    def extract_passages(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts.of(batch["text"])
        passages = _split_passages(words, min_words)
        numbers, counts, salts = (
            batch["runs"].flatten().flatten().to_numpy().reshape(-1, 3).T
        )
        run_ids, offsets = expand_counts(counts)
        run_starts = (
            np.searchsorted(
                passages[0], pc.list_parent_indices(batch["runs"]).to_numpy()
            )
            + numbers
        )
        rows, starts, lengths, anchors = (
            column[run_starts[run_ids] + offsets] for column in passages
        )
        first_words = words.bounds[rows] + starts
        byte_ranges = zip(
            words.starts[first_words].tolist(),
            words.ends[first_words + lengths - 1].tolist(),
        )
        keys = [batch["doc_id"].take(rows), batch["text_hash"].take(rows), starts]
        return [
            *keys,
            anchors,
            salts[run_ids],
            [words.data[start:end] for start, end in byte_ranges],
        ]

    key = corpus.document_key()
    by_doc = locations.groupBy(*key).agg(
        sort_array(collect_set(struct("number", "salts"))).alias("places")
    )
    runs = transform(
        _consecutive_runs(
            col("places"),
            lambda a, b: (a.number + 1 == b.number) & (a.salts == b.salts),
        ),
        lambda run: array(
            run.first.number, run.last.number - run.first.number + 1, run.first.salts
        ),
    )
    schema = (
        "doc_id long, text_hash int, start int, anchor long, salts int, words binary"
    )
    docs_with_runs = doc_store.join(by_doc.select(*key, runs.alias("runs")), "inner")
    return corpus.map_batches(
        _select_texts(docs_with_runs, "runs"), extract_passages, schema
    )


def _iter_passages(
    passages: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[tuple, bytes]]:
    """Iterate over ``(origin, text)`` pairs, where the origin is the passage's sort key in the corpus."""
    origins = zip(*(passages[name].to_pylist() for name in ORIGIN))
    return zip(origins, passages["words"].to_pylist())


def _with_origin(passages: DataFrame) -> DataFrame:
    return passages.withColumn("unnamed", isnull("doc_id"))


def _span_rows(origin: tuple, spans: list[list[int]]) -> list[tuple]:
    _, doc_id, text_hash, offset = origin
    return [
        (doc_id, text_hash, offset + start, offset + end, None) for start, end in spans
    ]


def _unmatched_window_rows(
    origin: tuple, words: list[bytes], spans: list[list[int]], min_words: int
) -> list[tuple]:
    _, doc_id, text_hash, offset = origin
    return [
        (
            doc_id,
            text_hash,
            offset + window_start,
            None,
            b" ".join(words[window_start : window_start + min_words]),
        )
        for window_start in range(len(words) - min_words + 1)
        if not any(start <= window_start <= end - min_words for start, end in spans)
    ]


def _rows_to_columns(rows: list[tuple]) -> list:
    return list(zip(*rows)) or [()] * len(MATCHES.split(","))


def _match_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    """Broadcast an automaton built from a small materialized reference, and match the passages map-side."""
    passages = _with_origin(passages)
    reference = SuffixAutomaton()
    earliest = (
        passages.groupBy("words")
        .agg(F.min(struct(*ORIGIN)).alias("origin"))
        .select("origin.*", "words")
    )
    for origin, passage in sorted(_iter_passages(earliest.toArrow())):
        reference.add(passage.split(), origin)
    get_automaton = corpus.broadcast(passages.sparkSession, reference)

    def match_batch(batch: pa.RecordBatch) -> list:
        matches = []
        for origin, passage in _iter_passages(batch):
            matches += _span_rows(
                origin,
                get_automaton().earlier_spans(passage.split(), origin, min_words),
            )
        return _rows_to_columns(matches)

    return corpus.map_batches(passages, match_batch, MATCHES)


def _match_in_shards(
    passages: DataFrame, n_passages: int, shard_key: Column, min_words: int
) -> DataFrame:
    """Match each shard's passages, in corpus order, against an automaton of the earlier ones that had new content.

    A salted passage (``salts`` > 1) is compared with only some of its anchor's passages, so its unmatched windows are
    also returned, with their ``words``. The automaton is append-only, so results for fully matched passages are cached.
    """
    schema = to_arrow_schema(DataType.fromDDL(MATCHES))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = None
        automaton = SuffixAutomaton()
        match_cache = {}
        for batch in batches:
            matches = []
            shard_salts = zip(
                batch["shard"].to_numpy().tolist(), batch["salts"].to_numpy().tolist()
            )
            for (shard, salts), (origin, passage) in zip(
                shard_salts, _iter_passages(batch)
            ):
                if shard != current_shard:
                    current_shard = shard
                    automaton = SuffixAutomaton()
                    match_cache = {}
                if (spans := match_cache.get(passage)) is None:
                    words = passage.split()
                    if (spans := automaton.earlier_spans(words, origin, min_words)) == [
                        [0, len(words)]
                    ]:
                        match_cache[passage] = spans
                    else:
                        automaton.add(words, origin)
                        matches += (
                            _unmatched_window_rows(origin, words, spans, min_words)
                            if salts > 1
                            else []
                        )
                matches += _span_rows(origin, spans)
            yield pa.record_batch(_rows_to_columns(matches), schema=schema)

    shard = pmod(shard_key, lit(n_passages // SHARD_PASSAGES + 1)).alias("shard")
    sharded = passages.select(
        shard, "doc_id", "text_hash", "start", "salts", "words"
    ).repartition("shard")
    return (
        _with_origin(sharded)
        .sortWithinPartitions("shard", *ORIGIN)
        .mapInArrow(match_partition, MATCHES)
    )


def _find_repeated_spans(doc_store: DocumentStore, min_words: int) -> DataFrame:
    """Return spans that together cover every repeated window."""
    anchors = _compute_anchors(_select_texts(doc_store.docs), min_words)
    repeated = materialize(anchors.groupBy("anchor").count().where("count > 1"))
    n_passages, max_per_anchor = (
        value or 0 for value in repeated.agg(F.sum("count"), F.max("count")).first()
    )
    salt_counts = repeated.select(
        "anchor", ceil(col("count") / HOT_PASSAGES).cast("int").alias("salts")
    )
    passages = _fetch_passages(
        doc_store, anchors.join(salt_counts, "anchor"), min_words
    )
    if (
        n_passages <= BROADCAST_PASSAGES
        and (lookup := Lookup.of(passages)).size <= BROADCAST_BYTES
    ):
        return _match_broadcast(lookup.table, min_words)
    salt = pmod(xxhash64("doc_id", "text_hash", "start"), "salts")
    matches = _match_in_shards(
        passages, n_passages, xxhash64("anchor", salt), min_words
    )
    if max_per_anchor <= HOT_PASSAGES:
        return matches
    # Salting can separate duplicates, so reshard the unmatched windows of hot anchors by content and match again.
    matches = materialize(matches)
    unmatched_windows = matches.where("words IS NOT NULL").withColumn("salts", lit(1))
    window_matches = _match_in_shards(
        unmatched_windows, unmatched_windows.count(), xxhash64("words"), min_words
    )
    return matches.where("words IS NULL").union(window_matches)


def _merged(spans: Column) -> Column:
    """Merge sorted spans that are adjacent or overlap. Spans are never nested, so their ends are sorted too."""
    runs = _consecutive_runs(spans, lambda a, b: a.end >= b.start)
    return transform(
        runs,
        lambda run: struct(run.first.start.alias("start"), run.last.end.alias("end")),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[tuple[int, int, bytes]]:
    """Remove spans and their trailing whitespace. Return (word count, removed word count, remaining text) per text."""
    words, results = TokenizedTexts.of(texts), []
    lengths = pc.binary_length(texts).to_numpy()
    bounds = zip(
        lengths.tolist(),
        np.cumsum(lengths + 1).tolist(),
        words.bounds.tolist(),
        words.bounds[1:].tolist(),
    )
    for text_spans, (length, text_end, word_start, word_end) in zip(
        spans.to_pylist(), bounds
    ):
        segments, position = [], text_end - length
        for span in text_spans:
            segments.append(
                words.data[position : words.starts[word_start + span["start"]]]
            )
            position = (
                words.starts[word_start + span["end"]]
                if word_start + span["end"] < word_end
                else text_end
            )
        n_removed = sum(span["end"] - span["start"] for span in text_spans)
        results.append(
            (
                word_end - word_start,
                n_removed,
                b"".join([*segments, words.data[position:text_end]]),
            )
        )
    return results


def remove_repeated_substrings(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` consecutive words that also occurs earlier in the corpus.

    Words are delimited by ASCII whitespace. An occurrence is earlier if it is in a document with a smaller id or starts
    at a smaller offset in the same document. Windows are compared on the original input. ``text`` is replaced by the
    remaining text, with its spacing preserved. Adds ``n_words``, ``n_removed`` and ``spans``, the maximal removed spans
    as zero-based, end-exclusive word offsets.

    Null texts become empty strings. Null ids sort last, and different texts with the same id are ordered by hash. Rows
    with the same id and text count as one document: they get the same result and are not deduplicated against each
    other. Texts are never truncated, empty input gives empty output, and added columns overwrite any of the same name.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    doc_store = DocumentStore(docs)
    matches = _find_repeated_spans(doc_store, min_words).groupBy(*corpus.document_key())
    spans_by_doc = matches.agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    docs_with_spans = doc_store.join(
        spans_by_doc.withColumn("spans", _merged(col("spans")))
    )
    remove_spans_udf = corpus.make_text_udf(
        _remove_spans, "struct<n_words: long, n_removed: long, text: binary>"
    )
    temp_col = corpus.temp_column_name("trimmed")
    trimmed = col(temp_col)
    return (
        docs_with_spans.withColumn("spans", coalesce("spans", array()))
        .withColumn(temp_col, remove_spans_udf(corpus.text_or_empty(), "spans"))
        .withColumns(
            {
                "text": trimmed.text.cast("string"),
                "n_words": trimmed.n_words,
                "n_removed": trimmed.n_removed,
            }
        )
        .drop(temp_col)
    )
