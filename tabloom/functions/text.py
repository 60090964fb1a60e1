"""Feature extraction functions for text columns."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    conv,
    create_map,
    get,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    substring_index,
    transform,
    try_element_at,
    when,
)


def first_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Return the first keyword, in list order, that occurs in the lowercased text, or null if none does."""
    keyword_array = lit(list(keywords)).cast("array<string>")
    # Wrap the lowercased text in a single-element array so it is evaluated once rather than once per keyword.
    matches = transform(
        array(lower(text)),
        lambda lowered: F.filter(
            keyword_array, lambda keyword: lowered.contains(keyword)
        ),
    )
    return get(matches[0], 0)


def recode(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in a literal mapping, returning null for missing keys."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), value
    )


def replace_value(value: Column, placeholder, replacement) -> Column:
    """Replace values that exactly equal ``placeholder`` with ``replacement``."""
    return when(value == placeholder, replacement).otherwise(value)


def equals_flag(value: Column, expected) -> Column:
    """Return 1 where ``value`` equals ``expected`` and 0 otherwise. The comparison is null-safe."""
    return value.eqNullSafe(expected).cast("int")


def extract_text(text: Column, pattern: str, default: str | None = None) -> Column:
    """Extract group 1 of the first match, or return ``default``. Whitespace and word boundaries are Unicode-aware."""
    extracted = get(
        array_remove(array(regexp_extract(text, f"(?U){pattern}", 1)), ""), 0
    )
    return extracted if default is None else coalesce(extracted, lit(default))


def extract_number(text: Column, pattern: str, default: float) -> Column:
    """Extract group 1 of the first match as a double, or return ``default``."""
    return coalesce(extract_text(text, pattern).try_cast("double"), lit(float(default)))


def cast_matching(text: Column, pattern: str, data_type: str) -> Column:
    """Cast values that fully match ``pattern`` to ``data_type``. Non-matching values and failed casts become null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def digits_to_integer(text: Column) -> Column:
    """Concatenate all digits into an integer, dropping signs and decimal points. Null on overflow or no digits."""
    return regexp_replace(text, "[^0-9]+", "").try_cast("bigint")


def split_field(text: Column, separator: str, index: int) -> Column:
    """Split on ``separator`` and return the field at zero-based ``index``, or null if it is out of range."""
    return get(split(text, re.escape(separator)), index)


def hex_channels(color: Column) -> dict[str, Column]:
    """Parse the six hex digits after any leading ``#`` into red, green and blue channels, or nulls if absent."""
    rgb = conv(extract_text(color, r"\A#*+([0-9a-fA-F]{6})"), 16, 10).cast("int")
    return {
        name: shiftright(rgb, shift).bitwiseAND(255)
        for name, shift in (("red", 16), ("green", 8), ("blue", 0))
    }


def first_line(text: Column) -> Column:
    """Return the text before the first line feed."""
    return substring_index(text, "\n", 1)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def word_count(text: Column) -> Column:
    """Count the words delimited by Unicode whitespace."""
    return regexp_count(text, lit(r"(?U)\S++"))


def join_flags(names: Column) -> Column:
    """Join an array of flag names with ``|`` in code point order, skipping nulls."""
    return array_join(sort_array(names), "|")
