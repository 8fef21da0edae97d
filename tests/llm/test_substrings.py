"""Tests for substring deduplication against a brute-force sliding-window search."""

import random

import pytest

from hashmark.llm.substrings import MAX_PERIOD, difference_cover, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    words,
)


def find_removed_words(texts, window_size):
    seen = set()
    removed_positions = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        for start in range(len(tokens) - window_size + 1):
            if (ngram := tuple(tokens[start : start + window_size])) in seen:
                removed_positions[doc_id].update(range(start, start + window_size))
            seen.add(ngram)
    return removed_positions


@pytest.mark.parametrize("period", [1, 2, 7, 13, 20, MAX_PERIOD])
def test_any_two_positions_have_common_offset_into_difference_cover(period):
    cover = difference_cover(period)
    residues = range(period)
    assert all(
        any({(a + n) % period, (b + n) % period} <= set(cover) for n in residues)
        for a in residues
        for b in residues
    )
    assert len(cover) <= period**0.5 + 2


@pytest.mark.parametrize("window", [1, 5, 20, 50])
def test_removes_repeats_at_every_alignment(spark, window):
    rng = random.Random(window)
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * 300,
        "ha ho " * 40,
        *[generate_text(rng, 90)] * 30,
        (generate_text(rng, 20_000) + "\n") * 3,
    ]
    for first_offset in range(13):
        for second_offset in range(13):
            passage = generate_text(rng, window + rng.choice([-1, 0, 0, 0, 1]))
            texts += [
                f"{generate_text(rng, offset)} {passage} {generate_text(rng, rng.randrange(3))}"
                for offset in (first_offset, second_offset)
            ]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    actual = collect_by_id(remove_repeats(create_documents_df(spark, texts), window))
    expected = find_removed_words(texts, window)
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        assert {pos for span in row.removed for pos in range(*span)} == expected[doc_id]
        assert words(row.text) == [
            word
            for pos, word in enumerate(words(texts[doc_id]))
            if pos not in expected[doc_id]
        ]
        assert (row.n_words, row.n_removed) == (
            len(words(texts[doc_id])),
            len(expected[doc_id]),
        )


def test_deduplicates_ids_and_preserves_whitespace_and_passthrough_columns(spark):
    rows = [
        (1, " a b\tc\n"),
        (1, " a b\tc\n"),
        (2, "x\n\na b c y\tz"),
        (2, "less"),
        (None, "y z w"),
        (3, None),
    ]
    result_df = remove_repeats(
        create_documents_df(spark, rows), 3, carry=["block", "a.b"]
    ).select("doc_id", "text", "block", "`a.b`")
    expected = {1: " a b\tc\n", 2: "x\n\ny\tz", 3: ""}
    assert sorted(result_df.collect()) == [
        (*row, "other", "other") for row in expected.items()
    ]


def test_texts_are_shuffled_once(spark, capsys):
    result_df = remove_repeats(
        create_documents_df(spark, {1: "a b c", 2: "a b c", 3: "b c d"}), 2
    )
    result_df.collect()
    result_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 2


def test_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, {})).collect() == []
