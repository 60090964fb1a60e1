"""Vectorized formatting of conversations as training text with a loss mask.

Every turn has the same sequence of segments, some of which may be empty. A cumulative sum of their byte lengths gives
each segment's offset in a preallocated Arrow buffer, and each segment column is scattered into that buffer in bulk.
This avoids building a string per turn.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    length,
    lit,
    size,
    substr,
    transform,
)

from tabloom.llm.chat_templates import INSTRUCT, ChatTemplate, unescape
from tabloom.llm.conversations import (
    PIECE_KEY,
    PIECE_TURNS,
    chunk_conversations,
    aggregate_by_conversation,
)

# Bytes copied per scatter block. This bounds memory use, as the indices are eight times the size of the data.
SCATTER_BYTES = 1 << 18

FORMATTED = "struct<text: string, loss_spans: array<struct<start: int, end: int>>>"


def _build_segments(
    roles: pa.Array, texts: pa.Array, is_first_turn: np.ndarray, template: ChatTemplate
) -> list[pa.Array]:
    """Build the opening, header, custom role name, separator, text and footer columns, with one row per turn."""
    role_index = pc.index_in(roles, pa.array(list(template.frames), pa.string()))
    frame_index = role_index.fill_null(len(template.frames))
    frames = [
        *((header, "", footer) for header, footer in template.frames.values()),
        template.named_frame,
    ]
    header, separator, footer = (
        pa.array(markers).take(frame_index) for markers in zip(*frames)
    )
    role_name = template.escape(pc.if_else(role_index.is_null(), roles, ""))
    return [
        pc.if_else(is_first_turn, template.opening, ""),
        header,
        role_name,
        separator,
        template.escape(texts),
        footer,
    ]


def _segment_offsets(lengths: Sequence[pa.Array]) -> np.ndarray:
    """Convert per-column segment lengths to start offsets in turn order, followed by the final end offset."""
    return np.append(
        0,
        np.column_stack([column.to_numpy() for column in lengths]).cumsum(
            dtype=np.int64
        ),
    )


def _scatter(
    target: np.ndarray, segments: pa.Array, target_offsets: np.ndarray
) -> None:
    """Copy the bytes of each segment into ``target`` at the corresponding ``target_offsets``."""
    segments = segments.cast(pa.large_string())
    _, offset_buffer, data = segments.buffers()
    source_offsets = np.frombuffer(offset_buffer, np.int64)[segments.offset :][
        : len(segments) + 1
    ]
    shifts = target_offsets - source_offsets[:-1]
    for block_start in range(source_offsets[0], source_offsets[-1], SCATTER_BYTES):
        block_end = min(block_start + SCATTER_BYTES, source_offsets[-1])
        first = np.searchsorted(source_offsets, block_start, "right") - 1
        last = np.searchsorted(source_offsets, block_end)
        lengths = np.diff(source_offsets[first : last + 1].clip(block_start, block_end))
        indices = np.arange(block_start, block_end) + np.repeat(
            shifts[first:last], lengths
        )
        target[indices] = np.frombuffer(
            data, np.uint8, block_end - block_start, block_start
        )


def render_turns(
    chunks: pa.Array,
    is_first: pa.Array,
    template: ChatTemplate,
    trained_roles: Sequence[str],
    train_footer: bool,
) -> pa.Array:
    """Render a column of non-empty turn lists as a struct column of ``text`` and ``loss_spans``."""
    turns = chunks.flatten()
    turn_counts = pc.list_value_length(chunks).to_numpy()
    chunk_offsets = np.append(0, turn_counts.cumsum())
    is_first_turn = np.zeros(len(turns), bool)
    is_first_turn[chunk_offsets[:-1]] = is_first.to_numpy(zero_copy_only=False)
    columns = _build_segments(
        turns.field("role"), turns.field("text"), is_first_turn, template
    )
    num_columns = len(columns)

    byte_offsets = _segment_offsets([pc.binary_length(column) for column in columns])
    buffer = pa.allocate_buffer(byte_offsets[-1])
    for index, column in enumerate(columns):
        _scatter(
            np.frombuffer(buffer, np.uint8), column, byte_offsets[index:-1:num_columns]
        )
    text_offsets = pa.array(byte_offsets[chunk_offsets * num_columns], pa.int32())
    texts = pa.StringArray.from_buffers(len(chunks), text_offsets.buffers()[1], buffer)

    char_offsets = _segment_offsets([pc.utf8_length(column) for column in columns])
    is_trained = pc.is_in(
        turns.field("role"), pa.array(trained_roles, pa.string())
    ).to_numpy(zero_copy_only=False)
    base_offsets = np.repeat(
        char_offsets[chunk_offsets[:-1] * num_columns], turn_counts
    )[is_trained]
    turn_ends = (np.flatnonzero(is_trained) + 1) * num_columns
    span_bounds = [
        pa.array(char_offsets[turn_ends - from_end] - base_offsets, pa.int32())
        for from_end in (2, 0 if train_footer else 1)
    ]
    span_offsets = pa.array(
        np.append(0, is_trained.cumsum())[chunk_offsets], pa.int32()
    )
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    )
    return pa.StructArray.from_arrays([texts, spans], ["text", "loss_spans"])


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    trained_roles: Sequence[str] = ("assistant",),
    train_footer: bool = False,
    piece_turns: int = PIECE_TURNS,
) -> DataFrame:
    """Format each conversation as ``text``, with ``loss_spans`` covering the turn text of the ``trained_roles``.

    Spans are zero-based, end-exclusive code point offsets. ``train_footer`` extends each span to include the turn's
    footer, so the model learns when to stop. A turn with empty text is kept with an empty span, and text is never
    truncated.

    Returns one row per chunk (see ``chunk_conversations``, which also covers nulls, ties, duplicate rows and extra
    columns). Concatenating a conversation's chunks in order gives its full text. Empty input produces empty output.
    """

    @arrow_udf(FORMATTED)
    def format_chunks(chunks: pa.Array, is_first: pa.Array) -> pa.Array:
        return render_turns(chunks, is_first, template, trained_roles, train_footer)

    chats = chunk_conversations(turns, piece_turns).withColumn(
        "chat", format_chunks("turns", col("piece") == 0)
    )
    return chats.select(*PIECE_KEY, "is_last", "chat.text", "chat.loss_spans")


def extract_trained_text() -> Column:
    """Extract and unescape the text covered by the loss mask of a formatted row."""
    span_texts = transform(
        "loss_spans", lambda span: substr("text", span.start + 1, span.end - span.start)
    )
    return unescape(array_join(span_texts, ""))


def round_trip_report(chats: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Report counts and digests of each conversation's turns and trained text, using only its text and loss mask."""
    parsed = chats.withColumns(
        {"turns": template.parse(col("text")), "trained": extract_trained_text()}
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    sums = {
        "n_turns": size("turns"),
        "loss_chars": length("trained"),
        "formatted_chars": length("text"),
    }
    report = aggregate_by_conversation(
        parsed,
        sums,
        {"turns_sha256": array_join(lines, ""), "loss_sha256": col("trained")},
    )
    return report.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
