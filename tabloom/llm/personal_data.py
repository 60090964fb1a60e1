"""PII detection using rules and context patterns bootstrapped from the rule matches.

Entities that match a rule are the seeds. The words around each identifier-like mention yield lexical patterns such
as ``call me _``, and the patterns and mentioned values form a bipartite graph. Confidence is propagated iteratively
over this graph, as in Snowball (Agichtein and Gravano 2000): a pattern is scored by the values it extracts, and a
value by its highest-confidence pattern. The implementation uses only native DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    forall,
    get,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from tabloom.llm.corpus import (
    document_key,
    join_annotations,
    alias_columns,
    text_or_empty,
)
from tabloom.llm.spans import (
    CONTEXT_CHARS,
    SPANS_SCHEMA,
    SpanRule,
    sort_spans,
    find_matches,
    empty_spans,
    evaluate_once,
)
from tabloom.session import materialize

DISCOVERED_KIND = "identifier"

# A discovered value gets lower confidence than the pattern that extracted it, which limits semantic drift.
CONFIDENCE_DECAY = 0.9


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        term = digit.cast("int") * (1 + index % 2)
        return when(term > 9, term - 9).otherwise(term)

    def is_valid(digits: Column) -> Column:
        terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), luhn_term)
        return length(digits).between(12, 19) & (
            aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return evaluate_once(_extract_digits(value), is_valid)


# Lookbehinds and possessive quantifiers keep matching linear-time and avoid stack overflows on very long runs.
RULES = (
    SpanRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanRule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    SpanRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    SpanRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)


@dataclass(frozen=True)
class MentionShape:
    """Criteria for candidate identifiers: a digit group, or a token of any length containing a digit or an at sign.

    A mention has at least ``min_chars`` characters. Digits separated by spaces or parentheses form one group if there
    are ``min_digits`` to ``max_digits`` of them. Patterns are extracted from the ``context_chars`` characters on either
    side. These settings do not restrict rule matches.
    """

    min_chars: int = 6
    min_digits: int = 6
    max_digits: int = 31
    context_chars: int = CONTEXT_CHARS

    @property
    def pattern(self) -> str:
        quantifier = f"{{{self.min_digits - 1},{self.max_digits - 1}}}"
        return (
            r"(?<![A-Za-z0-9._%+@/-])"
            r"(?:[+(]?[0-9](?:[ ().-]{0,2}[0-9])" + quantifier + r"+(?![A-Za-z0-9@_])"
            r"|(?=[A-Za-z._%+/-]*+[0-9@])[A-Za-z0-9]++(?:[._%+@/-]++[A-Za-z0-9]++)*+)"
        )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's context patterns: the preceding word, the two preceding words, and one word on each side."""
    left, right = (
        regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)
        for context in (before, after)
    )
    last_word, second_last_word = (
        try_element_at(left, lit(index)) for index in (-1, -2)
    )
    base = concat(last_word, lit(" _"))
    space = lit(" ")
    return array_compact(
        array(
            base,
            concat(second_last_word, space, base),
            concat(base, space, get(right, 0)),
        )
    )


def find_mentions(
    docs: DataFrame,
    rules: Sequence[SpanRule] = RULES,
    shape: MentionShape = MentionShape(),
) -> DataFrame:
    """Return one row per identifier-like mention with its offsets, ``value``, ``patterns`` and, for seeds, ``kind``."""
    text = text_or_empty()
    mentions = when(
        text.rlike("[0-9@]"), find_matches(text, shape.pattern, shape.context_chars)
    ).alias("mentions")
    # Drop the text before exploding so that it is not copied to every mention row.
    exploded = docs.select(*alias_columns(document_key()), mentions).select(
        *document_key(), inline_outer("mentions")
    )
    value = col("value")
    kinds = (
        when(value.rlike(rf"\A(?:{rule.pattern})\z") & rule.accepts(value), rule.kind)
        for rule in rules
    )
    return exploded.where(length(value) >= shape.min_chars).select(
        *document_key(),
        "start",
        "end",
        "value",
        coalesce(*kinds).alias("kind"),
        _context_patterns(col("before"), col("after")).alias("patterns"),
    )


def bootstrap_patterns(
    mentions: DataFrame,
    rounds: int = 3,
    min_confidence: float = 0.6,
    min_support: int = 5,
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the values they discover, both with ``kind`` and ``confidence``.

    A pattern's confidence for a kind is the total confidence of its distinct values of that kind, divided by its
    overall distinct value count plus one. A pattern is trusted once it reaches ``min_confidence`` with at least
    ``min_support`` known values. Counting distinct values prevents duplicate documents from inflating the score.
    Iteration stops early when a round adds no patterns.
    """
    if rounds < 1:
        raise ValueError("bootstrapping takes at least one round")
    edges = mentions.select(
        explode("patterns").alias("pattern"), "value", col("kind").alias("seed")
    ).distinct()
    pattern_counts = (
        edges.groupBy("pattern")
        .agg(count("*").alias("reach"))
        .where(col("reach") >= min_support)
    )
    graph = materialize(edges.join(materialize(pattern_counts), "pattern"))
    seed_edges = graph.where("seed IS NOT NULL").selectExpr(
        "pattern", "reach", "seed AS kind", "1D AS confidence"
    )
    unlabeled_edges = graph.where("seed IS NULL").drop("seed")
    labeled_edges, prev_trusted_count = seed_edges, 0
    for _ in range(rounds):
        scored = labeled_edges.groupBy("pattern", "kind").agg(
            F.round(F.sum("confidence") / (F.max("reach") + 1), 9).alias("confidence"),
            count("*").alias("support"),
        )
        trusted = materialize(
            scored.where(
                (col("confidence") >= min_confidence) & (col("support") >= min_support)
            )
        )
        extracted = unlabeled_edges.join(trusted, "pattern").groupBy("value", "kind")
        discovered = extracted.agg(
            (CONFIDENCE_DECAY * F.max("confidence")).alias("confidence")
        )
        if (trusted_count := trusted.count()) == prev_trusted_count:
            break
        prev_trusted_count = trusted_count
        labeled_edges = seed_edges.unionByName(
            unlabeled_edges.join(discovered, "value").drop("value")
        )
    return trusted, discovered


def find_personal_data(
    docs: DataFrame,
    rules: Sequence[SpanRule] = RULES,
    shape: MentionShape = MentionShape(),
    **bootstrap_kwargs,
) -> DataFrame:
    """Add ``spans``, containing the rule matches plus every mention of a discovered value as kind ``identifier``.

    Spans are sorted by start offset, then by rule order, and may overlap. Null and empty texts have no spans. Duplicate
    rows get the same spans, and IDs may be null or non-unique. ``bootstrap_kwargs`` are passed to ``bootstrap_patterns``.
    Text is never truncated, empty input produces empty output, and an existing ``spans`` column is replaced.
    """
    mentions = materialize(find_mentions(docs, rules, shape))
    _, discovered = bootstrap_patterns(mentions, **bootstrap_kwargs)
    discovered_spans = (
        mentions.join(discovered, "value", "left_semi")
        .groupBy(*document_key())
        .agg(
            collect_set(struct(lit(DISCOVERED_KIND), "start", "end"))
            .cast(SPANS_SCHEMA)
            .alias("spans")
        )
    )
    spans = concat(
        *(rule.spans(text_or_empty()) for rule in rules),
        coalesce("spans", empty_spans()),
    )
    return join_annotations(docs, discovered_spans, document_key()).withColumn(
        "spans", sort_spans(spans)
    )
