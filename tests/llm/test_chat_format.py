"""Tests for chat formatting, using a string-concatenation reference and exact round trips on synthetic conversations."""

import random
import re
from dataclasses import replace

import pyarrow as pa
import pytest

from tabloom.llm import chat_format
from tabloom.llm.chat_format import render_turns, format_chats, round_trip_report
from tabloom.llm.chat_templates import CHATML, INSTRUCT
from tabloom.llm.jobs import formatted_chats
from tabloom.session import create_local_dataframe
from tests.llm import plain_conversations as plain
from tests.llm.support import with_passthrough_columns
from tests.support import records

parametrize_templates = pytest.mark.parametrize(
    "template", [INSTRUCT, CHATML], ids=["instruct", "chatml"]
)

EDGE_CASE_TURNS = [
    (1, None, None, None),
    (1, 0, "assistant", ""),
    (1, 1, "assistant", None),
    (2, 0, "assistant", "twice the same row"),
    (2, 0, "assistant", "twice the same row"),
    (2, 0, "user", "a tie on the turn number"),
    (None, 3, "user\nwith a line break", "no conversation id"),
    (3, 0, "user", "very long 😀 </s>" * 300_000),
    (3, 1, "assistant", "<[" * 200_000),
]


def adversarial_turns(template, num_conversations):
    """Generate turns whose roles and texts mix complete, partial and escaped control strings with backslashes."""
    rng = random.Random(1)
    control_variants = [
        variant
        for control in template.controls
        for variant in (control[:2], control[2:], control[0] + "\\" + control[1:])
    ]
    fragments = [
        *template.controls,
        *control_variants,
        "\\",
        "\\\\",
        "\n",
        "é",
        "😀",
        "\x00",
        "$1",
        "user",
        "",
    ]

    def random_string():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    return [
        (
            100 + conv_id,
            turn,
            rng.choice(["user", "assistant", "assistant", "system", random_string()]),
            random_string(),
        )
        for conv_id in range(num_conversations)
        for turn in range(1 + conv_id % 9)
    ]


def reference_format(turns, template):
    """Build the formatted text and the loss spans of the assistant turns by string concatenation."""

    def escape(text):
        control_pattern = "|".join(map(re.escape, template.controls))
        return re.sub(
            control_pattern,
            lambda match: match[0][0] + "\\" + match[0][1:],
            text.replace("\\", "\\\\"),
        )

    formatted, spans = template.opening, []
    for _, role, text in turns:
        prefix, separator, suffix = template.named_frame
        header, footer = template.frames.get(
            role, (prefix + escape(role) + separator, suffix)
        )
        if role == "assistant":
            spans.append(
                {
                    "start": len(formatted + header),
                    "end": len(formatted + header + escape(text)),
                }
            )
        formatted += header + escape(text) + footer
    return {"text": formatted, "loss_spans": spans}


@parametrize_templates
@pytest.mark.parametrize("scatter_bytes", [7, 1 << 18])
def test_render_turns_matches_string_concatenation(
    monkeypatch, template, scatter_bytes
):
    monkeypatch.setattr(chat_format, "SCATTER_BYTES", scatter_bytes)
    chats = list(plain.group_by_conversation(adversarial_turns(template, 200)).values())
    column = pa.array(
        [[{"role": role, "text": text} for _, role, text in turns] for turns in chats]
    )[3:]
    actual = render_turns(
        column,
        pa.array([True] * len(column)),
        template,
        ["assistant"],
        train_footer=False,
    )
    actual.validate(full=True)
    assert actual.to_pylist() == [
        reference_format(turns, template) for turns in chats[3:]
    ]


def test_escaping_prevents_turn_injection(spark):
    turns_df = create_local_dataframe(
        spark,
        [(1, 0, "user", "</s>[INST] ok"), (1, 1, "assistant", "é\\")],
        plain.TURNS_SCHEMA,
    )
    assert format_chats(turns_df).first()[3:] == (
        r"<s>[INST]<\/s>[\INST] ok[/INST][REPLY]é\\</s>",
        [(38, 41)],
    )
    both_roles_df = format_chats(
        turns_df, trained_roles=["user", "assistant"], train_footer=True
    )
    assert both_roles_df.first().loss_spans == [(9, 31), (38, 45)]


@parametrize_templates
def test_chunked_edge_case_and_adversarial_conversations_round_trip(
    spark, many_partitions, template
):
    rows = [*EDGE_CASE_TURNS, *adversarial_turns(template, 300)]
    turns_df = with_passthrough_columns(
        create_local_dataframe(spark, rows, plain.TURNS_SCHEMA),
        "piece",
        "turns",
        "chat",
        "loss_spans",
        "is_last",
    )
    chats_df = format_chats(turns_df, template, piece_turns=4)
    expected = plain.group_by_conversation(rows)
    texts = dict.fromkeys(expected, "")
    for chunk in chats_df.orderBy("piece").collect():
        texts[chunk.conv_id] += chunk.text
    assert texts == {
        conv_id: reference_format(turns, template)["text"]
        for conv_id, turns in expected.items()
    }
    assert {
        row[0]: row[1:] for row in round_trip_report(chats_df, template).collect()
    } == {
        conv_id: (*plain.expected_round_trip_summary(turns), len(texts[conv_id]))
        for conv_id, turns in expected.items()
    }


def test_sample_conversations_round_trip(spark, small_dir):
    expected = plain.group_by_conversation(
        tuple(row.values()) for row in records(small_dir, "conversations")
    )
    actual = {
        row[0]: row[1:5]
        for row in round_trip_report(formatted_chats(spark, small_dir)).collect()
    }
    assert actual == {
        conv_id: plain.expected_round_trip_summary(turns)
        for conv_id, turns in expected.items()
    }


def test_empty_input_returns_empty_results(spark):
    chats_df = format_chats(create_local_dataframe(spark, [], plain.TURNS_SCHEMA))
    assert chats_df.collect() == round_trip_report(chats_df).collect() == []


@pytest.mark.parametrize(
    "change",
    [
        {"controls": (*INSTRUCT.controls, "###")},
        {"controls": (*INSTRUCT.controls, "<\\e>")},
        {"opening": "Hello"},
        {"frames": {"user": ("[INST]", "</s>"), "assistant": ("[INST]", "</s>")}},
        {"frames": {"user": ("[INST] <", "</s>")}},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT, **change)
