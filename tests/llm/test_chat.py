"""Tests for building chat training examples. All conversations are synthetic."""

from __future__ import annotations

import random

import pytest

from stationflow.llm.chat import ChatTemplate, expand_replies, summarize_examples
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, sha256

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
OTHER_TEMPLATE = ChatTemplate(
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>",
    ("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
)


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("system", "S"),
        ("user", "Q1"),
        ("assistant", "A1"),
        ("user", "Q2"),
        ("assistant", "</s>"),
        ("user", "Q3"),
    ]
    turns_df = documents(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)],
        TURN_SCHEMA,
    )
    first_exchange = "<|system|>\nS</s>\n<|user|>\nQ1</s>\n<|assistant|>\nA1</s>\n"
    examples = collect_sorted_rows(expand_replies(turns_df))
    assert [
        (num_turns, text, text[start:end])
        for _, num_turns, text, start, end in examples
    ] == [
        (3, first_exchange, "A1"),
        (5, first_exchange + "<|user|>\nQ2</s>\n<|assistant|>\n<\\/s></s>\n", "<\\/s>"),
    ]
    *_, (_, num_turns, _, start, end) = collect_sorted_rows(
        expand_replies(turns_df, keep_unanswered=True)
    )
    assert (num_turns, end - start) == (6, 0)


@pytest.mark.parametrize(
    ("template", "turns_per_task"), [(ChatTemplate(), 1000), (OTHER_TEMPLATE, 2)]
)
def test_arbitrary_roles_and_texts_round_trip_without_control_string_injection(
    spark, template, turns_per_task
):
    rng = random.Random(0)
    fragments = [*template.control_strings, *"\\<|>/s\n\r$", "\U0001f600", "im_end"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(200)
    ]
    conversations.append([("user", "long " * 200_000), ("assistant", "é" * 500_000)])
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    turns_df = documents(spark, rows, TURN_SCHEMA)
    examples_df = expand_replies(
        turns_df, template, keep_unanswered=True, turns_per_task=turns_per_task
    )

    expected = []
    for conv_id, messages in enumerate(conversations):
        loss_text = "".join(text for role, text in messages if role == "assistant")
        expected.append(
            (
                conv_id,
                len(messages),
                sha256("".join(f"{r}\n{t}\n" for r, t in messages)),
                len(loss_text),
                sha256(loss_text),
            )
        )
    assert [
        row[:5]
        for row in collect_sorted_rows(summarize_examples(examples_df, template))
    ] == expected
    assert all(
        text.count(template.closing.strip()) == num_turns
        for num_turns, text in collect_sorted_rows(examples_df, "n_turns", "text")
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "assistant", "z"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 1, None, None),
    ]
    summary_df = summarize_examples(
        expand_replies(documents(spark, [*rows, rows[1]], TURN_SCHEMA))
    )
    expected_transcript = "user\na\nuser\nb\nuser\nb\n\n\nassistant\nz\n"
    assert collect_sorted_rows(summary_df, "conv_id", "turns_sha256") == [
        (None, sha256(expected_transcript))
    ]


def test_empty_input_returns_no_examples(spark):
    assert (
        summarize_examples(expand_replies(documents(spark, [], TURN_SCHEMA))).count()
        == 0
    )
