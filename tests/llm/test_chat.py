"""Test conversation snapshot deduplication against a brute-force comparison. All turns are synthetic."""

import random

import pytest

from hashmark.llm.chat import ChatTemplate, format_conversations
from hashmark.operators.skew import WINDOW_ROW_LIMIT
from hashmark.session import create_small_dataframe
from tests.llm.corpus import collect_by_id, with_conflicting_columns


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def render_chatml(conversation):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


@pytest.mark.parametrize("max_window_rows", [1000, 4])
def test_removes_duplicate_and_prefix_conversations(spark, configure, max_window_rows):
    configure(WINDOW_ROW_LIMIT.setting, max_window_rows)
    rng = random.Random(1)
    choices = [("user", "hi"), ("assistant", "hi"), ("assistant", "né 🙂\n")]
    logs = [rng.choices(choices, k=rng.randrange(1, 6)) for _ in range(200)]
    rows = [
        (conv_id, conv_id % 3 + 2 * i, *turn)
        for conv_id, log in enumerate(logs)
        for i, turn in enumerate(log)
    ]
    actual = collect_by_id(
        format_conversations(
            create_turns_df(spark, rng.sample(rows * 2, 2 * len(rows)))
        )
    )

    maximal_logs = [
        log
        for log in logs
        if not any(len(other) > len(log) and other[: len(log)] == log for other in logs)
    ]
    assert actual.keys() == {logs.index(log) for log in maximal_logs}
    for conv_id, row in actual.items():
        assert row[1:5] == (
            0,
            len(logs[conv_id]),
            logs.count(logs[conv_id]),
            render_chatml(logs[conv_id]),
        )
        responses = [
            f"{text}<|im_end|>" for role, text in logs[conv_id] if role == "assistant"
        ]
        assert [row.text[start:stop] for start, stop in row.learned] == responses


def test_nulls_ties_and_long_texts(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 0, None, None),
        (1, None, "system", ""),
        (None, 0, "user", "x"),
        (2, 0, "user", long_text),
    ]
    rows += [
        (3, 0, "user", "a"),
        (3, 0, "user", "b"),
        (4, 0, "ab", "c"),
        (5, 0, "a", "bc"),
    ]
    actual = collect_by_id(format_conversations(create_turns_df(spark, rows)))
    assert actual.keys() == {1, 2, 3, 4, 5}
    assert actual[1].text == render_chatml([("system", ""), ("unknown", "")])
    assert (actual[2].text, actual[3].n_turns) == (
        render_chatml([("user", long_text)]),
        2,
    )


def test_splits_long_conversation_into_parts(spark):
    template = ChatTemplate("[", "] ", ".", " ", learned_role="bot")
    parts_df = format_conversations(
        create_turns_df(spark, [(1, i, "bot", str(i)) for i in range(3)]),
        template,
        turns_per_part=2,
    )
    expected = [
        (1, 0, 3, 1, "[bot] 0. [bot] 1. ", [(6, 8), (15, 17)]),
        (1, 1, 3, 1, "[bot] 2. ", [(6, 8)]),
    ]
    assert sorted(parts_df.collect()) == expected


def test_empty_input(spark):
    assert format_conversations(create_turns_df(spark, [])).collect() == []
