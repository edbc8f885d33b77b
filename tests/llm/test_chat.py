"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hazeline.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from tests.builders import create_df
from tests.comparing import get_executed_plan, collect_rows

TURNS_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, part string, turns string"
)


def decode_conversations(formatted_df, template=DEFAULT_TEMPLATE) -> dict:
    """Map each conversation ID to its parsed turns and the text selected by its loss mask."""
    text, conversations = col("text"), {}
    parsed_cols = [
        parse_turns(text, template),
        extract_loss_text(text, col("loss_spans"), template),
    ]
    for conv_id, turns, loss_text in (
        formatted_df.orderBy("part").select("conv_id", *parsed_cols).collect()
    ):
        prev_turns, prev_loss_text = conversations.get(conv_id, ([], ""))
        conversations[conv_id] = (
            prev_turns + list(map(tuple, turns)),
            prev_loss_text + loss_text,
        )
    return conversations


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    turns = [
        (1, 3, "assistant", "</s>"),
        (1, 0, "user", "😀"),
        (1, 1, "user", "b"),
        (1, 2, "assistant", "ok"),
    ]
    formatted_df = format_conversations(create_df(spark, TURNS_SCHEMA, turns))
    text = (
        "<|im_start|>user<|im_sep|>😀<|im_more|>b<|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>ok<|im_more|><\\/s><|im_end|>\n"
    )
    spans = [
        {"start": text.index("ok"), "length": 2},
        {"start": text.index("<\\"), "length": 5},
    ]
    assert collect_rows(formatted_df) == [(1, None, 4, text, spans)]
    assert "Python" not in get_executed_plan(
        formatted_df
    ) and "Arrow" not in get_executed_plan(formatted_df)


@pytest.mark.parametrize(
    "template",
    [DEFAULT_TEMPLATE, ChatTemplate("<s>", "[INST]", "[+]", "</s>", reserved=())],
)
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "[",
        "/s>",
        "s>",
        "|im_end|>",
        "|im_more|>",
        "INST]",
        "+]",
        "\n",
        "$1",
        template.start,
        "😀",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    def generate_turn():
        return (
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )

    conversations = {n: [generate_turn() for _ in range(1 + n % 7)] for n in range(400)}
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        create_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), template
    )
    expected = {
        n: (turns, "".join(text for role, text in turns if role == "assistant"))
        for n, turns in conversations.items()
    }
    assert decode_conversations(formatted_df, template) == expected


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "long <s> " * 200_000
    rows = [
        (1, None, "user", "last"),
        *((1, 0, "user", text) for text in "baa"),
        (1, 1, None, None),
    ]
    rows += [(None, 5, "assistant", long_text), (None, -5, "assistant", None)]
    assert decode_conversations(
        format_conversations(create_df(spark, TURNS_SCHEMA, rows))
    ) == {
        1: (
            [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
            "",
        ),
        None: ([("assistant", ""), ("assistant", long_text)], long_text),
    }
    assert format_conversations(create_df(spark, TURNS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "numbers",
    [range(600), [*range(599), 2**62], [7] * 600, [None] * 600],
    ids=["dense", "outlier", "tied", "null"],
)
def test_splits_large_conversation_into_bounded_parts(spark, numbers):
    turns = [("assistant", f"{max(position, 300):03}") for position in range(600)]
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, turn_number, *turn) for turn_number, turn in zip(numbers, turns)],
    )
    formatted_df = format_conversations(turns_df, part_turns=50)
    assert formatted_df.agg(F.max("n_turns")).first()[0] <= 50
    assert decode_conversations(formatted_df) == {
        1: (turns, "".join(text for _, text in turns))
    }


def test_template_rejects_ambiguous_markers():
    with pytest.raises(ValueError):
        ChatTemplate(end="<<end>>")
    with pytest.raises(ValueError):
        ChatTemplate(start="<s")
