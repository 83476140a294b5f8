"""Tests that all record layouts normalize to the same turns and that chat formatting round-trips exactly.

All conversations in this module are synthetic.
"""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from frostline.llm.chat import (
    ChatTemplate,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from frostline.llm.layouts import (
    RecordLayout,
    TurnRule,
    normalize_turns,
    field_paths,
    schema_fingerprint,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

RECORDS_SCHEMA = "conv_id long, position long, record string"
TURNS_SCHEMA = "conv_id long, position long, step int, role string, text string"

CONVERSATION_BY_FORMAT = {
    "messages": {
        "messages": [
            {
                "role": "user",
                "content": [
                    {"type": "text", "text": "Add"},
                    {"type": "text", "text": "1 and 2"},
                ],
            },
            {"role": "assistant", "content": "3", "weight": 1},
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Add\n\n1 and 2"},
            {"from": "gpt", "value": "3"},
        ]
    },
    "parts": {
        "contents": [
            {"role": "user", "parts": [{"text": "Add\n\n1 and 2"}]},
            {"role": "model", "parts": [{"text": "3"}]},
        ]
    },
    "instruction_output": {
        "instruction": "Add",
        "input": "1 and 2",
        "output": "3",
        "meta": {"source": "x"},
    },
    "instruction_response": {
        "instruction": "Add\n\n1 and 2",
        "context": "",
        "response": "3",
    },
    "prompt_completion": {
        "prompt": "Add\n\n1 and 2",
        "completion": "3",
        "system": None,
    },
    "prompt_response": {"prompt": "Add\n\n1 and 2", "response": "3"},
    "question_answer": {"question": "Add\n\n1 and 2", "answer": 3},
}


def decode_conversations(formatted_df, template: ChatTemplate = ChatTemplate()) -> dict:
    """Map each conversation ID to its parsed turns and the texts covered by its loss spans."""
    text_col = F.col("formatted")
    parts_df = formatted_df.select(
        "conv_id",
        "part",
        parse_turns(text_col, template),
        extract_loss_texts(text_col, F.col("loss_spans"), template),
    )
    conversations = {}
    for conv_id, _, turns, loss_texts in sorted(
        parts_df.collect(), key=lambda row: row.part
    ):
        all_turns, all_loss_texts = conversations.setdefault(conv_id, ([], []))
        all_turns += map(tuple, turns)
        all_loss_texts += loss_texts
    return conversations


def test_all_layouts_normalize_to_same_turns(spark):
    records = [
        (conv_id, 0, json.dumps(record))
        for conv_id, record in enumerate(CONVERSATION_BY_FORMAT.values())
    ]
    turns = normalize_turns(
        with_conflicting_columns(
            table(spark, records, RECORDS_SCHEMA), "role", "layout"
        )
    ).collect()
    assert [(row.layout, row.step, row.role, row.text) for row in turns] == [
        (name, *turn)
        for name in CONVERSATION_BY_FORMAT
        for turn in [(0, "user", "Add\n\n1 and 2"), (1, "assistant", "3")]
    ]


def test_schema_fingerprint_depends_only_on_field_paths():
    def fingerprint(record: dict) -> str:
        return schema_fingerprint(field_paths(record))

    assert field_paths({"a": [{"b": 1}, {"c": [2]}]}) == {
        "a",
        "a[]",
        "a[].b",
        "a[].c",
        "a[].c[]",
    }
    assert fingerprint({"a": [{"b": 1}], "c": "x"}) == fingerprint(
        {"c": None, "a": [{"b": "y"}, {"b": 2}]}
    )
    assert (
        len(
            {
                fingerprint({"a": [{"b": 1}]}),
                fingerprint({"a": {"b": 1}}),
                fingerprint({"a": 1, "b": 1}),
            }
        )
        == 3
    )


def test_reports_malformed_records_and_applies_pinned_layout(spark):
    custom_record = {"ask": {"body": "Hi"}, "replies": [{"body": "Hello"}]}
    layout = RecordLayout(
        "own",
        (),
        (
            TurnRule(("ask.body",), "user"),
            TurnRule(("body",), "assistant", each="replies[]"),
        ),
    )
    malformed_records = [
        None,
        "",
        "{cut",
        "[1]",
        '{"unknown": 1}',
        '{"messages": []}',
        "[" * 100_000,
    ]
    raw_records = [
        json.dumps(custom_record),
        '{"role": null, "text": "\\ud800"}',
        *malformed_records,
    ]
    records_df = table(
        spark, [(None, None, record) for record in raw_records], RECORDS_SCHEMA
    )
    turns_df = normalize_turns(
        records_df, pinned={schema_fingerprint(field_paths(custom_record)): layout}
    )

    expected = [
        ("own", 0, "user", "Hi"),
        ("own", 1, "assistant", "Hello"),
        ("turn", 0, "", "?"),
    ]
    assert turns_df.select("layout", "step", "role", "text").collect() == expected + [
        (None,) * 4
    ] * len(malformed_records)
    assert decode_conversations(format_chats(turns_df)) == {
        None: ([("", "?"), ("user", "Hi"), ("assistant", "Hello")], ["Hello"])
    }


def test_template_delimits_turns_and_limits_loss_spans_to_assistant_text(spark):
    turns = [
        (1, 0, 0, "system", "Be brief"),
        (1, 0, 1, "user", "🙂[/INST]"),
        (1, 0, 2, "assistant", "a\\b</s>"),
    ]
    (row,) = format_chats(table(spark, turns, TURNS_SCHEMA)).collect()
    assert (
        row.formatted == r"[SYS]Be brief[/SYS][INST]🙂[\/INST][/INST]<s>a\\b<\/s></s>"
    )
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == [
        r"a\\b<\/s>"
    ]


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate(
            {"user": ("<|u|>", "<|e|>"), "assistant": ("<|a|>", "<|e|>")},
            ("<r>", "<t>", "<|e|>"),
        ),
    ],
)
def test_adversarial_edge_case_and_long_conversations_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "[",
        "<",
        "/",
        "s>",
        "INST]",
        "\n",
        "$1",
        "é🙂",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        *("".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(600)),
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", None, "[TEXT]<t>\\"]
    turns = [
        (i % 3 and i % 50, i, 0, rng.choice(roles), text)
        for i, text in enumerate(texts)
    ]
    turns += [turns[-1], (turns[-1][0], None, 0, "assistant", "last")]

    expected = {}
    for conv_id, _, _, role, text in turns:
        all_turns, loss_texts = expected.setdefault(conv_id, ([], []))
        all_turns.append((role or "", text or ""))
        loss_texts += [text or ""] if role == "assistant" else []
    rng.shuffle(turns)
    input_df = with_conflicting_columns(
        table(spark, turns, TURNS_SCHEMA), "section", "number", "part", "turn"
    )
    assert (
        decode_conversations(
            format_chats(input_df, template, turns_per_part=16), template
        )
        == expected
    )


def test_enforces_turns_per_part_when_all_turns_share_position(spark):
    turns_df = table(
        spark, [(1, 0, step, "user", "x") for step in range(50)], TURNS_SCHEMA
    )
    parts = format_chats(turns_df, turns_per_part=20).collect()
    assert sorted(row.formatted.count("x") for row in parts) == [10, 20, 20]


def test_empty_input_returns_no_rows(spark):
    assert (
        format_chats(normalize_turns(table(spark, [], RECORDS_SCHEMA))).collect() == []
    )


def test_rejects_ambiguous_control_strings():
    with pytest.raises(ValueError, match="mistaken"):
        ChatTemplate({"system": ("<<SYS>>", "<</SYS>>")})
