"""Tests for the quality rules against pure Python reference counts and distances."""

import math
import random
import re
from collections import Counter

import pytest

from hashmark.llm import originals, queries
from hashmark.llm.rules import apply_rules, build_language_references
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    perturb_text,
    collect_by_id,
    create_documents_df,
    generate_text,
    words,
)
from tests.support import get_data_dir

RNG = random.Random(1)
CLEAN_DOCUMENTS = [
    (doc_id, generate_text(RNG, RNG.randrange(20, 400), lang), lang)
    for doc_id, lang in enumerate(["xx", "yy"] * 40)
]


def compute_base_counts(text):
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def js_distance(counts, reference):
    pairs = [
        (count / sum(counts), ref_prob)
        for count, ref_prob in zip(counts, reference, strict=True)
    ]
    return math.sqrt(
        sum(
            prob * math.log2(2 * prob / sum(pair))
            for pair in pairs
            for prob in pair
            if prob
        )
        / 2
    )


def test_base_counts(spark):
    nine_words = "a b c d e f g h i"
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\na\r\n\n<b>|",
        "x " * 8,
        "x " * 9,
        f"{nine_words} {generate_text(RNG, 42)} {nine_words}",
    ]
    texts += [
        f"{nine_words} {generate_text(RNG, 41)} {nine_words}",
        generate_text(RNG, 150_000) + " ho" * 30,
    ]
    texts += [
        "".join(RNG.choices(["a ", "b ", "a\n"], k=RNG.randrange(90)))
        for _ in range(50)
    ]
    results = apply_rules(
        create_documents_df(spark, [*enumerate(texts), (3, texts[3]), (None, texts[3])])
    ).collect()
    assert len(results) == len(texts) + 2
    for row in results:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert actual == compute_base_counts(row.text) and not (
            row.kept and row.base_failed
        )
        assert (row.words, row.row, row["a.b"]) == ("other",) * 3


def test_distances_and_kept_flags(spark):
    text = generate_text(RNG, 300)
    # Deliberately corrupted documents: all uppercase, injected symbols, and a wrong language label.
    corrupted_docs = [
        (-1, text.upper(), "xx"),
        (-2, text.replace(" ", "## "), "xx"),
        (-3, text, "yy"),
    ]
    unscored_docs = [
        (-4, text.upper(), None),
        (-5, " ".join("ABCDEFGHIJKLMNOPQRSTUV"), "xx"),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *CLEAN_DOCUMENTS,
            *corrupted_docs,
            *unscored_docs,
            (-6, f"{text} Ka 12,! €", "xx"),
        ],
    )
    results = collect_by_id(apply_rules(docs_df))
    references = collect_by_id(build_language_references(docs_df))
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {-1, -2, -3}
    assert {
        (results[doc_id].character_distance, results[doc_id].word_distance)
        for doc_id in (-4, -5)
    } == {(None, None)}

    _, char_class_freqs, top_words, word_freqs = references["xx"]
    word_counts = Counter(
        word for row in results.values() if row.lang == "xx" for word in words(row.text)
    )
    assert (
        top_words
        == sorted(
            filter(str.isalpha, word_counts),
            key=lambda word: (-word_counts[word], word),
        )[:16]
    )
    assert word_freqs[:-1] == pytest.approx(
        [word_counts[word] / word_counts.total() for word in top_words]
    )
    top_word_counts = [words(text).count(word) for word in top_words]
    assert results[-6].word_distance == pytest.approx(
        js_distance([*top_word_counts, 303 - sum(top_word_counts)], word_freqs)
    )
    char_class_counts = [302, len(text) - 298, 1, 1, 0, 2, 1, 1]
    assert results[-6].character_distance == pytest.approx(
        js_distance(char_class_counts, char_class_freqs)
    )


def test_keeps_clean_documents_when_a_third_of_corpus_is_repetitive(spark):
    results = collect_by_id(
        apply_rules(
            create_documents_df(
                spark,
                [
                    *CLEAN_DOCUMENTS,
                    *((-n, "buy now " * 500, "xx") for n in range(1, 40)),
                ],
            )
        )
    )
    assert {doc_id for doc_id, row in results.items() if row.kept} == {
        doc_id for doc_id, _, _ in CLEAN_DOCUMENTS
    }


def test_low_diversity_texts_contribute_to_word_reference(spark):
    # A text with eight distinct words counts as at most 16 words, so each word gets a total weight of 2.
    docs_df = create_documents_df(
        spark, [*CLEAN_DOCUMENTS, (-1, "ka lo mi nu pe ra so tu " * 100, "xx")]
    )
    _, _, top_words, word_freqs = collect_by_id(build_language_references(docs_df))[
        "xx"
    ]
    word_counts = Counter(
        word
        for _, text, lang in CLEAN_DOCUMENTS
        if lang == "xx"
        for word in words(text)
    )
    word_counts.update(words("ka lo mi nu pe ra so tu " * 2))
    assert word_freqs[:-1] == pytest.approx(
        [word_counts[word] / word_counts.total() for word in top_words], rel=1e-5
    )


@pytest.mark.parametrize("changes", [0, 3])
def test_corrupted_duplicates_do_not_dominate_low_resource_language_reference(
    spark, changes
):
    rng = random.Random(2)
    clean_docs = [row for row in CLEAN_DOCUMENTS if row[2] == "xx" or row[0] < 40]
    corrupted_text = generate_text(rng, 300, "yy").replace(
        " ", "## "
    )  # Deliberately corrupted with symbols
    duplicates = [
        (-n, perturb_text(rng, corrupted_text, changes), "yy") for n in range(1, 32)
    ]
    results = collect_by_id(
        apply_rules(create_documents_df(spark, [*clean_docs, *duplicates]))
    )
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {
        doc_id for doc_id, _, _ in duplicates
    }


def test_bitmap_collisions_do_not_drop_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(originals, "BITMAP_SLOTS", 1)
    deduplicated_rows = originals.deduplicate_texts(
        create_documents_df(spark, [*CLEAN_DOCUMENTS, *CLEAN_DOCUMENTS[:40]])
    ).collect()
    assert sorted(map(tuple, deduplicated_rows)) == sorted(
        (lang, text) for _, text, lang in CLEAN_DOCUMENTS
    )


def test_kept_flags_match_labels_without_python_udfs_or_shuffle(spark, capsys):
    data_dir = get_data_dir("sf0.01")
    result_df = queries.quality_rules(spark, data_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange hash", capsys.readouterr().out)
    labeled_df = result_df.where("n_words >= 20").join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_empty_input(spark):
    assert apply_rules(create_documents_df(spark, {})).collect() == []
