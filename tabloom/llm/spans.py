"""Regex matching with character offsets, implemented as native column expressions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    isnotnull,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

CONTEXT_CHARS = 48


def empty_spans() -> Column:
    return F.array().cast(SPANS_SCHEMA)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row regardless of how often ``func`` references it."""
    return transform(F.array(value), lambda x: func(x))[0]


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending to an array instead would take quadratic time."""

    def add_stride(sums: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan_levels(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return evaluate_once(
        values.cast("array<int>"),
        lambda array: aggregate(scan_levels(array), array, add_stride),
    )


def find_matches(
    text: Column, pattern: str, context_chars: int = CONTEXT_CHARS
) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex, or null if there are none.

    ``pattern`` must not match the empty string. Each match has ``value``, ``start`` and ``end`` (zero-based code point
    offsets, end exclusive). ``before`` and ``after`` hold up to ``context_chars`` characters of surrounding text,
    stopping at adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = _prefix_sums(
            transform(values, lambda value, index: length(gaps[index]) + length(value))
        )
        return transform(
            ends,
            lambda end, index: struct(
                values[index].alias("value"),
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                right(gaps[index], lit(context_chars)).alias("before"),
                left(gaps[index + 1], lit(context_chars)).alias("after"),
            ),
        )

    return evaluate_once(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(
            size(values) > 0,
            evaluate_once(
                split(text, pattern), lambda gaps: build_matches(values, gaps)
            ),
        ),
    )


@dataclass(frozen=True)
class SpanRule:
    """A rule that labels matches of ``pattern`` as ``kind`` if they satisfy ``accepts``. Rejected matches are not retried."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = isnotnull

    def spans(self, text: Column) -> Column:
        """Return this rule's spans in ``text``, ordered by position. The result is never null."""
        accepted = F.filter(
            find_matches(text, self.pattern), lambda match: self.accepts(match.value)
        )
        spans = transform(
            accepted, lambda match: struct(lit(self.kind), match.start, match.end)
        )
        return coalesce(spans.cast(SPANS_SCHEMA), empty_spans())


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable."""
    keyed_spans = transform(
        spans, lambda span, index: struct(span.start, index, span.alias("span"))
    )
    return sort_array(keyed_spans)["span"]
