"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from riskloom.llm.chat_format import ChatTemplate, format_conversations
from riskloom.sources.tables import local_table
from tests.helpers import rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("[", "]", ";")


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_removes_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(0)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    convs = {
        conv_id: tuple(rng.choices(choices, k=rng.randint(1, 6)))
        for conv_id in range(400)
    }
    turns = [
        (conv_id, conv_id % 3 + index * (1 + conv_id % 2), *turn)
        for conv_id, conv in convs.items()
        for index, turn in enumerate(conv)
    ]
    rng.shuffle(turns)
    prefixes = {conv[:size] for conv in convs.values() for size in range(len(conv))}
    all_convs = list(convs.values())
    expected = {
        (all_convs.index(conv), all_convs.count(conv)): "".join(
            f"[{role}]{text};" for role, text in conv
        )
        for conv in set(all_convs) - prefixes
    }

    actual = defaultdict(str)
    df = local_table(spark, turns, TURNS_SCHEMA)
    for row in sorted(
        format_conversations(
            df, PLAIN_TEMPLATE, turns_per_part=turns_per_part
        ).collect()
    ):
        actual[row.conv_id, row.n_copies] += row.text
        assert row.n_turns <= turns_per_part
    assert actual == expected


def test_formats_edge_case_rows_and_marks_trained_spans(spark):
    long_text = "😀" * 500_000
    turns = [
        (1, 0, "user", None),
        (1, 1, "assistant", long_text),
        (1, 1, "assistant", long_text),
        (1, 2, "user", "b"),
        (1, 2, "assistant", "c"),
        (1, None, None, "first"),
        (2, -4, "unknown", "first"),
        (2, 7, "user", ""),
        (3, 0, "unknownf", "irst"),
        (None, 0, "user", "stray"),
    ]
    df = local_table(spark, turns, TURNS_SCHEMA).withColumns(
        {"part": lit(9), "turns": lit("x")}
    )
    conv_1, conv_3 = sorted(format_conversations(df, PLAIN_TEMPLATE).collect())
    assert (
        conv_1.text
        == f"[unknown]first;[user];[assistant]{long_text};[assistant]c;[user]b;"
    )
    assert conv_1[:4] == (1, 0, 5, 1) and conv_3 == (3, 0, 1, 1, "[unknownf]irst;", [])
    assert [conv_1.text[start:end] for start, end in conv_1.trained_spans] == [
        f"{long_text};",
        "c;",
    ]


def test_splits_into_parts_with_null_or_tied_turn_numbers(spark):
    texts = [f"{number:03}" for number in range(250)]
    turns = [(1, None if text < "120" else 5, "user", text) for text in texts] * 2
    turns += [(2, index, "user", text) for index, text in enumerate(texts[:200])]
    turns += [(3, 40, "user", "alone")]
    random.Random(0).shuffle(turns)
    df = local_table(spark, turns, TURNS_SCHEMA)
    *parts, conv_3 = sorted(
        format_conversations(df, PLAIN_TEMPLATE, turns_per_part=16).collect()
    )
    assert [row[:3] for row in parts] == [
        (1, part, min(16, 250 - 16 * part)) for part in range(16)
    ]
    assert "".join(row.text for row in parts) == "".join(
        f"[user]{text};" for text in texts
    )
    assert conv_3 == (3, 2, 1, 1, "[user]alone;", [])


def test_empty_input_returns_no_rows(spark):
    assert rows(format_conversations(local_table(spark, [], TURNS_SCHEMA))) == []
