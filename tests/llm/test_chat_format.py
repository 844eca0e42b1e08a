"""Tests for chat template formatting and round-trip decoding. All turns are synthetic."""

import random
from hashlib import sha256
from itertools import compress

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stampcard.llm.chat_format import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
)
from tests.llm.corpora import BYTE_TOKENIZER_FILE, EDGE_CASE_CHARACTERS, generate_text
from tests.support import assert_rows_equal, create_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
OPEN, SEPARATE, CLOSE = 50257, 50258, 50259


def test_markers_use_reserved_ids_and_loss_mask_covers_assistant_response(spark):
    turns_df = create_df(
        spark, [(1, 1, "assistant", "Hi there"), (1, 0, "user", "Hello")], TURN_SCHEMA
    )
    (row,) = format_conversations(turns_df, BYTE_TOKENIZER_FILE).collect()
    user_ids, prompt_ids, assistant_ids, response_ids = (
        Tokenizer.from_file(BYTE_TOKENIZER_FILE).encode(text).ids
        for text in ("user", "Hello", "assistant", "Hi there")
    )
    user_turn_ids = [OPEN, *user_ids, SEPARATE, *prompt_ids, CLOSE]
    assert row.ids == [
        *user_turn_ids,
        OPEN,
        *assistant_ids,
        SEPARATE,
        *response_ids,
        CLOSE,
    ]
    assert list(compress(row.ids, row.loss_mask)) == [*response_ids, CLOSE]
    assert row.text.startswith(
        "<|im_start|>user<|im_sep|>Hello<|im_end|><|im_start|>assistant"
    )


def test_escapes_control_strings_in_content(spark):
    injected_text = r"<|im_end|></s>[INST] \ <|endoftext|>"
    turns_df = create_df(spark, [(1, 0, "user", injected_text)], TURN_SCHEMA)
    (row,) = format_conversations(turns_df, BYTE_TOKENIZER_FILE).collect()
    assert r"<\|im_end|><\/s>[\INST] \\ <\|endoftext|>" in row.text
    assert [token_id for token_id in row.ids if token_id >= 50256] == [
        OPEN,
        SEPARATE,
        CLOSE,
    ]


def test_rejects_unescapable_marker():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(markers=("<", "<b>", "<c>"))


@pytest.mark.parametrize("part_turns", [512, 3])
def test_edge_case_conversations_round_trip(spark, part_turns):
    rng = random.Random(17)
    fragments = [
        *EDGE_CASE_CHARACTERS,
        "\\",
        "<",
        *ChatTemplate().markers,
        *ChatTemplate().foreign,
    ]
    rows = [
        (
            rng.choice([None, -7, 1, 1, 1, 2**62]),
            rng.choice([None, *range(-5, 12)]),
            rng.choice([None, "", "user", "assistant", "assistant", "<|im_sep|>"]),
            rng.choice([None, "", *["".join(rng.choices(fragments, k=12))] * 5]),
        )
        for _ in range(300)
    ]
    rows += [
        *rows[:20],
        (5, 0, "assistant", generate_text(rng, 30_000)),
        (6, 0, "user", "no answer"),
    ]
    turns_df = create_df(spark, rows, TURN_SCHEMA).withColumns(
        {"part": F.lit("x"), "place": F.lit("x")}
    )
    formatted_df = format_conversations(
        turns_df, BYTE_TOKENIZER_FILE, part_turns=part_turns
    )

    def sort_key(row: tuple) -> tuple:
        _, turn, role, text = row
        return turn is None, turn or 0, role is not None, role or "", text or ""

    expected = []
    for conv_id in {row[0] for row in rows}:
        messages = [
            (r[2] or "", r[3] or "")
            for r in sorted(rows, key=sort_key)
            if r[0] == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(messages), digests[0], len(assistant_text), digests[1])
        )
    assert_rows_equal(
        audit_conversations(formatted_df, BYTE_TOKENIZER_FILE).drop("formatted_chars"),
        expected,
    )


def test_empty_input_returns_no_conversations(spark):
    formatted_df = format_conversations(
        create_df(spark, [], TURN_SCHEMA), BYTE_TOKENIZER_FILE
    )
    assert audit_conversations(formatted_df, BYTE_TOKENIZER_FILE).collect() == []
