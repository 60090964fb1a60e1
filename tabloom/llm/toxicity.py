"""A toxicity classifier regularised by counterfactual logit pairing (Garg et al. 2019).

Some identity terms appear mostly in abusive training examples, so a naive classifier learns to treat them as toxic.
To reduce this bias, labelled sentences that mention an identity term are paired with copies that substitute another
term, and the loss penalises the difference between the two logits.

The model is a sparse logistic regression on words and word stems with non-negative weights. A text's score is the
maximum over the full text and its overlapping windows, so benign words can neither offset nor dilute toxic content.
Spark handles feature extraction, feature selection and corpus scoring.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, log, xxhash64

from tabloom.llm.corpus import map_batches, valid_utf8_text, make_text_udf
from tabloom.llm.words import (
    HashIndex,
    RaggedArray,
    TokenizedTexts,
    expand_counts,
    tokenize_normalized,
)
from tabloom.session import materialize

# Terms within a tuple are interchangeable when generating counterfactuals.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "sikh",
        "buddhist",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "protestants",
        "hindus",
        "sikhs",
        "buddhists",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
    ),
    ("american", "canadian", "chinese", "indian", "japanese", "mexican", "nigerian"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

THRESHOLD = 0.7
STEM_BYTES = (4, 5, 6, 7)

# Length normalisation scale: feature values track raw counts well below this many words, and frequencies above it.
SHORT_TEXT = 100

# Sliding window stride in words. Each window is two strides long.
WINDOW_STEP = 50

SPARSITY = 0.1

# Converged once a sweep's relative change in the objective is within TOLERANCE. Fails after MAX_SWEEPS sweeps.
TOLERANCE = 1e-6
MAX_SWEEPS = 100_000

# Maximum features added to the active set per iteration, until no remaining feature would improve the fit.
FEATURES_PER_STEP = 2000

SENTENCE = re.compile(r"[^.!?\n]+")


def _features(words: TokenizedTexts) -> Iterator[RaggedArray]:
    """Yield the word hashes, followed by the stem hashes for each stem length."""
    yield words.hashes()
    for length in STEM_BYTES:
        stems = words.stems(length).hashes()
        yield RaggedArray(~stems.values, stems.bounds)


class Vocabulary:
    """The hashed features available to a model."""

    def __init__(self, features: np.ndarray):
        self.features = features
        self._postings = HashIndex(features)

    def hits(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and column index of every feature occurrence."""
        matches = [
            (features, *self._postings.find(features.values))
            for features in _features(words)
        ]
        rows = [features.owners_of(positions) for features, positions, _ in matches]
        return np.concatenate(rows), np.concatenate(
            [columns for *_, columns in matches]
        )

    def cells(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectorise the texts into a sparse feature matrix in COO format (rows, columns, values)."""
        words = tokenize_normalized(texts)
        return _normalize_term_counts(*self.hits(words), np.diff(words.bounds))


def _normalize_term_counts(
    rows: np.ndarray, columns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate occurrences into COO entries with sublinear term frequency, normalised by text length in words."""
    packed_indices, counts = np.unique(rows << 32 | columns, return_counts=True)
    rows = packed_indices >> 32
    return (
        rows,
        packed_indices & 0xFFFFFFFF,
        np.sqrt(counts / (1 + lengths[rows] / SHORT_TEXT)),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    def logits(
        self, rows: np.ndarray, columns: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute each text's logit from its feature occurrences (see ``Vocabulary.hits``) and its length in words."""
        rows, columns, values = _normalize_term_counts(rows, columns, lengths)
        return self.intercept + np.bincount(
            rows, values * self.weights[columns], len(lengths)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        words = tokenize_normalized(texts)
        lengths = np.diff(words.bounds)
        text_ids, segment_numbers = expand_counts(-(-lengths // WINDOW_STEP))
        bounds = np.append(
            words.bounds[text_ids] + segment_numbers * WINDOW_STEP, words.bounds[-1]
        )
        segment_ids, columns = self.vocabulary.hits(replace(words, bounds=bounds))
        max_logits = self.logits(text_ids[segment_ids], columns, lengths)
        # Window i spans segments i - 1 and i, and is valid only if both belong to the same text.
        window_lengths = np.append(np.diff(bounds), 0) + np.append(0, np.diff(bounds))
        window_logits = self.logits(
            np.append(segment_ids, segment_ids + 1), np.tile(columns, 2), window_lengths
        )
        np.maximum.at(
            max_logits,
            text_ids[segment_numbers > 0],
            window_logits[:-1][segment_numbers > 0],
        )
        return _sigmoid(max_logits)

    def score(self) -> Column:
        """Return the toxicity probability of the full ``text``. Null and empty texts get the model's minimum score."""
        return make_text_udf(self.probabilities, "double")(valid_utf8_text())


class IdentitySwapper:
    """Generates counterfactual sentences by replacing each identity term with another from the same group."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._others = {
            term: [other for other in group if other != term]
            for group in groups
            for term in group
        }
        self._terms = HashIndex(
            tokenize_normalized(pa.array(self._others, pa.string())).hashes().values
        )
        self._pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, self._others))})\b")

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the indices of texts with identity terms, the sentences containing them, and their counterfactuals."""
        word_hashes = tokenize_normalized(texts).hashes()
        rows = np.unique(word_hashes.owners_of(self._terms.find(word_hashes.values)[0]))
        mentions = [
            ". ".join(filter(self._pattern.search, SENTENCE.findall(text.lower())))
            for text in texts.take(rows).to_pylist()
        ]
        return (
            rows,
            pa.array(mentions, pa.string()),
            pa.array(map(self._swap, mentions), pa.string()),
        )

    def _swap(self, text: str) -> str:
        text_hash = zlib.crc32(text.encode())
        return self._pattern.sub(
            lambda match: (others := self._others[match[0]])[text_hash % len(others)],
            text,
        )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return the texts of at most ``limit`` labelled ids, sampled by hash so the result is deterministic."""
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return materialize(
        texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )


def _screen_features(examples: DataFrame) -> DataFrame:
    """Return each ``feature`` associated with toxic texts, with its document-frequency G statistic as ``promise``."""

    def count_features(batch: pa.RecordBatch) -> list[np.ndarray]:
        feature_sets = [
            features.distinct()
            for features in _features(tokenize_normalized(batch["text"]))
        ]
        values, rows = map(
            np.concatenate,
            zip(*((hashes.values, hashes.owners()) for hashes in feature_sets)),
        )
        features, columns, doc_counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        return [
            features.view(np.int64),
            np.bincount(columns[toxic], minlength=len(features)),
            doc_counts,
        ]

    partial = map_batches(
        examples.select("text", "toxic"),
        count_features,
        "feature long, toxic long, texts long",
    )
    counts = materialize(
        partial.groupBy("feature").agg(
            F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
        )
    )
    prior = counts.selectExpr(
        "(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(texts), 0) + 2)"
    ).first()[0]
    rate = col("toxic") / col("texts")
    kl_divergence = rate * log(rate / prior) + coalesce(
        (1 - rate) * log((1 - rate) / (1 - prior)), lit(0)
    )
    toxic_features = counts.where((col("toxic") > 1) & (rate > prior))
    return toxic_features.select(
        "feature", (col("texts") * kl_divergence).alias("promise")
    )


def _find_candidate_features(
    examples: DataFrame, screened: DataFrame, model: ToxicityModel
) -> DataFrame:
    """Return the screened features that are not in the model and would improve it.

    A feature qualifies if the negative gradient of the labelled loss (``promise``) exceeds the L1 penalty.
    """

    def compute_gradients(batch: pa.RecordBatch) -> list[np.ndarray]:
        words = tokenize_normalized(batch["text"])
        lengths = np.diff(words.bounds)
        feature_sets = list(_features(words))
        probs = _sigmoid(model.logits(*model.vocabulary.hits(words), lengths))
        residuals = batch["toxic"].to_numpy(zero_copy_only=False) - probs
        features, columns = np.unique(
            np.concatenate([hashes.values for hashes in feature_sets]),
            return_inverse=True,
        )
        rows, columns, values = _normalize_term_counts(
            np.concatenate([hashes.owners() for hashes in feature_sets]),
            columns,
            lengths,
        )
        is_new = ~np.isin(features, model.vocabulary.features)
        return [
            features[is_new].view(np.int64),
            np.bincount(columns, values * residuals[rows])[is_new].astype(float),
        ]

    partial = map_batches(
        examples.select("text", "toxic"), compute_gradients, "feature long, pull double"
    )
    candidates = (
        partial.groupBy("feature")
        .agg(F.round(F.sum("pull"), 9).alias("promise"))
        .where(f"promise > {SPARSITY}")
    )
    return candidates.join(screened, "feature", "left_semi")


def _select_top_features(features: DataFrame) -> list[int]:
    return [
        row.feature
        for row in features.orderBy(desc("promise"), "feature")
        .limit(FEATURES_PER_STEP)
        .collect()
    ]


def _build_design_matrix(
    examples: DataFrame, vocabulary: Vocabulary, swapper: IdentitySwapper
) -> pa.Table:
    """Build the sparse design matrix in COO format.

    It has one row per example, with the intercept in column 0, and one difference row per counterfactual pair.
    """

    def build_entries(batch: pa.RecordBatch) -> list:
        texts = batch["text"]
        rows, columns, values = vocabulary.cells(texts)
        all_rows = np.arange(len(texts))
        parts = [
            (all_rows, np.zeros_like(all_rows), np.ones(len(texts))),
            (rows, columns + 1, values),
        ]
        n_unpaired = len(texts) + len(rows)
        identity_rows, original, swapped = swapper.pairs(texts)
        for sign, sentences in ((1, original), (-1, swapped)):
            rows, columns, values = vocabulary.cells(sentences)
            parts.append((identity_rows[rows], columns + 1, sign * values))
        rows, columns, values = map(np.concatenate, zip(*parts))
        return [
            batch["doc_id"].take(rows),
            np.arange(len(rows)) >= n_unpaired,
            batch["toxic"].take(rows),
            columns,
            values,
        ]

    entries = map_batches(
        examples,
        build_entries,
        "doc_id long, paired boolean, toxic boolean, column int, value double",
    )
    summed = entries.groupBy("doc_id", "paired", "toxic", "column").agg(
        F.sum("value").cast("float").alias("value")
    )
    return summed.where("value != 0").toArrow()


def _solve(cells: pa.Table, start: np.ndarray, pairing: float) -> np.ndarray:
    """Minimise the penalised log loss by coordinate descent, starting from ``start`` (intercept first, then weights).

    Difference rows have a target of 0.5, which makes their log loss a smooth absolute value of the logit difference.
    """
    cells = cells.sort_by(
        [(name, "ascending") for name in ("column", "doc_id", "paired")]
    )
    doc_ids, paired, toxic, columns, values = (
        column.to_numpy() for column in cells.columns
    )
    rows = 2 * np.unique(doc_ids, return_inverse=True)[1] + paired
    targets = np.where(paired, 0.5, toxic)
    weighted_values = np.where(paired, pairing, 1.0) * values
    weights = start.copy()
    n_cols = len(start)
    first_entries = np.unique(rows, return_index=True)[1]
    bounds = np.searchsorted(columns, np.arange(n_cols + 1))
    logits = np.bincount(rows, values * start[columns]) + 0.0

    def compute_objective() -> float:
        losses = (
            np.logaddexp(0, logits[rows[first_entries]])
            - targets[first_entries] * logits[rows[first_entries]]
        )
        losses = np.where(paired[first_entries], pairing * (losses - np.log(2)), losses)
        return losses.sum() + SPARSITY * weights[1:].sum() + 0.005 * weights[0] ** 2

    def update_coordinate(column: int) -> None:
        entries = slice(bounds[column], bounds[column + 1])
        probs = _sigmoid(logits[rows[entries]])
        # A small L2 penalty keeps the intercept finite when all labels are the same.
        gradient = weighted_values[entries] @ (probs - targets[entries]) + (
            SPARSITY if column else 0.01 * weights[0]
        )
        curvature = (
            weighted_values[entries] @ (values[entries] * probs * (1 - probs)) + 0.01
        )
        step = np.clip(
            -gradient / curvature, max(-1.0, -weights[column]) if column else -1.0, 1.0
        )
        weights[column] += step
        logits[rows[entries]] += step * values[entries]

    for _ in range(MAX_SWEEPS):
        prev_objective = compute_objective()
        gradients = np.bincount(
            columns, weighted_values * (_sigmoid(logits)[rows] - targets), n_cols
        )
        active_columns = (
            np.flatnonzero((weights[1:] > 0) | (gradients[1:] < -SPARSITY)) + 1
        )
        for column in (0, *active_columns):
            update_coordinate(column)
        if abs(prev_objective - compute_objective()) <= TOLERANCE * prev_objective:
            return weights
    raise RuntimeError(f"the toxicity fit did not converge in {MAX_SWEEPS:,} sweeps")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 5.0,
    identities: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled in ``labels`` (``doc_id``, ``toxic``).

    ``pairing`` is the weight of a counterfactual pair relative to a labelled example; 0 disables the regulariser.
    ``identities`` lists groups of two or more interchangeable lowercase terms. Training uses the full texts of at most
    ``max_examples`` labelled ids, and considers every feature that is associated with toxic texts and occurs in at
    least two of them.

    Label rows containing nulls are ignored, and an id with conflicting labels is treated as toxic. If an id has several
    texts, the lexicographically greatest is used. Texts are never truncated, and other columns are not read. With no
    training examples, every text scores 0.5.
    """
    examples = _sample_examples(docs, labels, max_examples)
    screened = _screen_features(examples)
    swapper = IdentitySwapper(identities)
    features = _select_top_features(screened)
    solution = np.zeros(1)
    while True:
        vocabulary = Vocabulary(np.array(features, np.int64).view(np.uint64))
        warm_start = np.pad(solution, (0, len(features) + 1 - len(solution)))
        solution = _solve(
            _build_design_matrix(examples, vocabulary, swapper), warm_start, pairing
        )
        model = ToxicityModel(vocabulary, solution[1:], float(solution[0]))
        if not (
            new_features := _select_top_features(
                _find_candidate_features(examples, screened, model)
            )
        ):
            nonzero = model.weights > 0
            return ToxicityModel(
                Vocabulary(vocabulary.features[nonzero]),
                model.weights[nonzero],
                model.intercept,
            )
        features += new_features


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, unchanged. Each row is scored independently."""
    return docs.where(model.score() < threshold)
