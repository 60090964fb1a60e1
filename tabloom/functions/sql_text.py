"""Helpers for building wide select lists as SQL strings, which Spark plans much faster than Column API calls."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import count


def quoted(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def column_list_sql(names: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(map(quoted, names))


def disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Append a suffix such as ``~2`` to colliding names, ignoring case because Spark is case-insensitive."""
    used_names: dict[str, str] = {}
    for name in names:
        candidates = (
            name if suffix == 1 else f"{name}~{suffix}" for suffix in count(1)
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())


def double(value: float | None) -> str:
    """Format a value as a SQL double literal that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def double_array_sql(values: Iterable) -> str:
    """Format ``values`` as a SQL array literal of doubles, preserving nesting."""
    items = [
        double_array_sql(value) if isinstance(value, Iterable) else double(value)
        for value in values
    ]
    return f"array({', '.join(items)})" if items else "CAST(array() AS ARRAY<DOUBLE>)"
