"""Tests for chat formatting. All conversation turns are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from tests.llm.support import table, uses_python_udf, add_conflicting_columns
from tieout.llm.chat import ChatTemplate, check_turn_order, format_conversations

ROLES = {"s": "system", "u": "user", "a": "assistant", "?": "tool<says>\n"}


def make_conversations_df(spark, rows):
    int_type, string_type = pa.int64(), pa.string()
    return table(
        spark, rows, conv_id=int_type, turn=int_type, role=string_type, text=string_type
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[(", ")=.", "[$]", "", ())]
)
def test_text_round_trips_and_loss_covers_only_assistant_turns(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        template.closing[:-1],
        "\\",
        "\\\\",
        "1",
        "3",
        ">",
        "\n",
        "😀",
    ]
    chats = [
        [
            (ROLES[role], "".join(rng.choices(fragments, k=rng.randrange(7))))
            for role in "sua?ua"
        ]
        for _ in range(200)
    ]
    rows = [
        (n, i, *turn) for n, chat in enumerate(chats) for i, turn in enumerate(chat)
    ]
    formatted_df = format_conversations(
        make_conversations_df(spark, rng.sample(rows, len(rows))), template
    )
    loss_texts_col = transform(
        F.filter("segments", lambda segment: segment["loss"])["text"], template.unescape
    )
    actual = formatted_df.select(
        "conv_id", "text", template.parse(col("text")), loss_texts_col
    ).collect()
    assert len(actual) == len(chats) and not uses_python_udf(formatted_df)
    for conv_id, text, turns, loss_texts in actual:
        assert turns == chats[conv_id]
        assert loss_texts == [content for role, content in turns if role == "assistant"]
        assert [text.count(marker) for marker in template.controls[:3]] == [6, 6, 6]


def test_turn_order_state_carries_across_parts(spark):
    rng = random.Random(1)
    role_orders = ["ua" * 50, "s" + "ua" * 9 + "u", "ua" * 20 + "a" + "ua" * 5, "s"]
    role_orders += [
        "".join(rng.choices("suuuaaa?", k=rng.randrange(1, 5))) for _ in range(300)
    ]
    rows = [
        (n, i - 4, ROLES[r], "")
        for n, order in enumerate(role_orders)
        for i, r in enumerate(order)
    ]
    result_df = check_turn_order(
        make_conversations_df(spark, rows), ChatTemplate(), part_turns=3
    )
    assert sorted(result_df.collect()) == [
        (
            n,
            bool(re.fullmatch("s?(ua)*u?", order)),
            bool(re.fullmatch("s?(ua)+", order)),
        )
        for n, order in enumerate(role_orders)
    ]


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "x" * 1_000_000
    rows = [(None, None, None, None), (None, 0, "user", "b"), (None, 0, "user", "a")]
    rows += [(1, 0, "assistant", long_text)] * 2
    turns_df = add_conflicting_columns(make_conversations_df(spark, rows))
    parts_df = format_conversations(turns_df, ChatTemplate(learn_closing=True)).sort(
        "conv_id", "part"
    )
    first, second, third = parts_df.collect()
    assert first.text == "<turn>user<says>a</turn>\n<turn>user<says>b</turn>\n"
    assert (second.conv_id, second.text, second.valid) == (
        None,
        "<turn><says></turn>\n",
        False,
    )
    assert [segment.text for segment in third.segments if segment.loss] == [
        long_text,
        "</turn>",
    ] * 2


@pytest.mark.parametrize("closing", ["", "##", "\\end", "1>", "<turn>!"])
def test_rejects_ambiguous_markers(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)


def test_empty_input(spark):
    assert (
        format_conversations(make_conversations_df(spark, []), ChatTemplate()).collect()
        == []
    )
