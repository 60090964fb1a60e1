"""Chat templates: turn markers, escaping to prevent marker injection, and parsing of formatted text."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

ESCAPE = "\\"


def _has_overlap(left: str, right: str) -> bool:
    return any(
        left.endswith(right[:size]) for size in range(1, min(len(left), len(right)))
    )


@dataclass(frozen=True)
class ChatTemplate:
    """The markers used to format a conversation.

    ``opening`` starts a conversation, and ``frames`` maps each known role to its turn header and footer. Custom roles
    are written by name using ``named_frame``: a header before the role, a separator before the text, and a footer.

    Every marker starts with one of the ``controls``. Texts and roles are escaped by doubling backslashes and inserting
    a backslash after the first character of each control string, so only the template can emit control strings.
    """

    controls: Sequence[str]
    opening: str
    frames: Mapping[str, tuple[str, str]]
    named_frame: tuple[str, str, str]

    def __post_init__(self) -> None:
        markers = [
            *self.named_frame,
            *(marker for frame in self.frames.values() for marker in frame),
        ]
        if any(len(control) < 2 or ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, none of them a backslash"
            )
        if not all(
            marker.startswith(tuple(self.controls))
            for marker in (*markers, *filter(None, [self.opening]))
        ):
            raise ValueError("every marker must start with a control string")
        if any(
            _has_overlap(marker, control)
            for marker in (*markers, *self.controls)
            for control in self.controls
        ):
            raise ValueError(
                "no marker or control string may end as a control string begins"
            )
        headers = [header for header, _ in self.frames.values()]
        for strings in (headers, self.controls):
            if sum(inner in outer for inner in strings for outer in strings) > len(
                strings
            ):
                raise ValueError(
                    "no header may contain another, and no control string another"
                )

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and control strings in a text column."""
        texts = pc.replace_substring(texts, ESCAPE, 2 * ESCAPE)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + ESCAPE + control[1:]
            )
        return texts

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into each turn's ``role`` and original ``text``, using only the markers."""
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self.controls})
        )
        content_pattern = (
            f"(?:[^{first_chars}]++|(?!{'|'.join(map(re.escape, self.controls))}).)*+"
        )
        turn_patterns = [
            content_pattern.join(map(re.escape, frame))
            for frame in (self.named_frame, *self.frames.values())
        ]
        named_pattern = (
            rf"(?s)\A{f'({content_pattern})'.join(map(re.escape, self.named_frame))}\z"
        )

        def build_turn(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), unescape(text).alias("text"))

        def parse_turn(raw_turn: Column) -> Column:
            role, text = (
                regexp_extract(raw_turn, named_pattern, group) for group in (1, 2)
            )
            parsed = when(
                raw_turn.contains(self.named_frame[1]) & raw_turn.rlike(named_pattern),
                build_turn(unescape(role), text),
            )
            for role_name, (header, footer) in self.frames.items():
                content = raw_turn.substr(
                    lit(len(header) + 1), length(raw_turn) - len(header) - len(footer)
                )
                parsed = parsed.when(
                    raw_turn.startswith(header), build_turn(lit(role_name), content)
                )
            return parsed

        return transform(
            regexp_extract_all(formatted, lit(f"(?s){'|'.join(turn_patterns)}"), 0),
            parse_turn,
        )


def unescape(text: Column) -> Column:
    """Reverse ``ChatTemplate.escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCT = ChatTemplate(
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[SYS]",
        "[/SYS]",
        "[REPLY]",
        "[ROLE]",
        "[TEXT]",
        "[/ROLE]",
    ),
    opening="<s>",
    frames={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    named_frame=("[ROLE]", "[TEXT]", "[/ROLE]"),
)

CHATML = ChatTemplate(
    controls=("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
    opening="",
    frames={
        role: (f"<|im_start|>{role}\n", "<|im_end|>\n")
        for role in ("system", "user", "assistant")
    },
    named_frame=("<|im_start|>", "<|im_sep|>", "<|im_end|>\n"),
)
