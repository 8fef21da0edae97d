"""Test both n-gram operators against pure-Python reference models and held-out labels."""

import math
import random
from collections import Counter, defaultdict

import pytest

from hashmark.llm import queries
from hashmark.llm.cross_entropy import MatchedModels, cross_entropy_difference
from hashmark.llm.perplexity import KneserNey, classify_quality
from hashmark.operators.skew import WINDOW_ROW_LIMIT
from hashmark.session import create_small_dataframe
from tests.brute_force import roc_area
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    perturb_text,
    collect_by_id,
    create_documents_df,
    generate_text,
    words,
)
from tests.support import get_data_dir

START, END = " start", " end"


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = [
                0,
                *(self.discount(Counter(counts.values()), k) for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(count_of_counts, k):
        if not count_of_counts[k]:
            return k / 2
        estimate = (
            k
            - (k + 1)
            * count_of_counts[1]
            / (count_of_counts[1] + 2 * count_of_counts[2])
            * count_of_counts[k + 1]
            / count_of_counts[k]
        )
        return estimate if 0 < estimate < k else k / 2

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + words(text) + [END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not counts:
            return lower_order_prob
        ngram_count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + backoff_mass * lower_order_prob
        ) / sum(counts.values())

    def loss(self, text):
        ngrams = Counter(self.ngrams(text))
        return (
            -sum(
                count * math.log(self.chance(ngram)) for ngram, count in ngrams.items()
            )
            / ngrams.total()
        )


def build_reference_bigram_loss(train_texts, vocabulary):
    def get_bigrams(text):
        tokens = [
            word if word in vocabulary else word.encode()[-1] for word in words(text)
        ]
        return list(zip([END, *tokens], [*tokens, END]))

    bigram_counts = Counter(
        bigram for text in train_texts for bigram in get_bigrams(text)
    )
    unigram_counts = Counter()
    discounted_counts = {
        bigram: count - 0.7 for bigram, count in bigram_counts.items() if count > 1
    }
    discounted_totals = Counter()
    for bigram, count in bigram_counts.items():
        unigram_counts[bigram[1]] += count
        discounted_totals[bigram[0]] += discounted_counts.get(bigram, 0)

    def get_probability(context, token):
        unigram_prob = (unigram_counts[token] + 0.5) / (
            total + 0.5 * (len(vocabulary) + 257)
        )
        context_count = unigram_counts[context]
        return (
            (
                discounted_counts.get((context, token), 0)
                + (context_count - discounted_totals[context]) * unigram_prob
            )
            / context_count
            if context_count
            else unigram_prob
        )

    total = unigram_counts.total()
    return lambda text: -sum(
        math.log(get_probability(*bigram)) for bigram in get_bigrams(text)
    ) / len(get_bigrams(text))


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNey([generate_text(random.Random(1), 300)], 3)
    for context in [(START, START), ("ka", "lo"), ("never", "seen")]:
        assert sum(
            model.chance((*context, word)) for word in [*model.followers[()], "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "hot_ngrams"), [(1, 0), (3, 50), (4, 10**6)])
def test_perplexity_matches_reference_model(spark, order, hot_ngrams):
    rng = random.Random(2)
    train_texts = {
        lang: [generate_text(rng, rng.randrange(80), lang or "xx") for _ in range(30)]
        for lang in ("xx", "yy", None)
    }
    rows = [(0, text, lang) for lang, texts in train_texts.items() for text in texts]
    model = KneserNey.train(create_documents_df(spark, rows), order)

    texts = [
        *EDGE_CASE_TEXTS,
        train_texts["xx"][0],
        generate_text(rng, 200),
        generate_text(rng, 50, "yy"),
        "ka lo mi " * 20_000,
    ]
    cases = dict(enumerate((text, lang) for lang in train_texts for text in texts))
    actual = collect_by_id(
        model.losses(
            create_documents_df(
                spark, [(doc_id, *case) for doc_id, case in cases.items()]
            ),
            hot_ngrams,
        )
    )
    reference_models = {
        lang: ReferenceKneserNey(texts, order) for lang, texts in train_texts.items()
    }
    for doc_id, (text, lang) in cases.items():
        assert actual[doc_id][1:] == (
            len(words(text)),
            pytest.approx(reference_models[lang].loss(text), abs=1e-5),
        )


def test_classifies_edge_case_rows(spark):
    rng = random.Random(3)
    clean_rows = [(doc_id, generate_text(rng, 150), "xx") for doc_id in range(120)]
    garbled = " ".join(
        f"{word}#!" for word in words(generate_text(rng, 100))
    )  # Deliberately corrupted
    edge_case_rows = [
        (-1, garbled, "xx"),
        (-2, None, "xx"),
        (-3, "", None),
        (-4, "short#!", "xx"),
        (-5, garbled, None),
    ]
    trusted_df = create_small_dataframe(
        spark, [(doc_id,) for doc_id in [*range(80), 5, None, 999]], "doc_id long"
    )
    actual = collect_by_id(
        classify_quality(
            create_documents_df(
                spark,
                [*clean_rows, *edge_case_rows, clean_rows[100], (None, "x", "xx")],
            ),
            trusted_df,
        )
    )
    assert (
        all(
            actual[doc_id].kept and actual[doc_id].max_perplexity
            for doc_id, _, _ in clean_rows
        )
        and len(actual) == 125
    )
    assert [actual[doc_id].kept for doc_id, _, _ in edge_case_rows] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert (actual[-4].max_perplexity, actual[-5].perplexity, actual[100].n_words) == (
        None,
        None,
        300,
    )


def test_uses_all_trusted_documents_for_training_and_threshold(spark):
    rng = random.Random(7)
    texts = {doc_id: generate_text(rng, 25) for doc_id in range(1000)}
    docs_df = create_documents_df(spark, texts)
    actual = collect_by_id(classify_quality(docs_df, docs_df, quantile=1.0, slack=1.0))
    fold_by_id = dict(docs_df.selectExpr("doc_id", "pmod(xxhash64(text), 2)").collect())
    models = [
        ReferenceKneserNey(
            [
                text
                for doc_id, text in texts.items()
                if fold_by_id[doc_id] != held_out_fold
            ],
            3,
        )
        for held_out_fold in (0, 1)
    ]
    expected = {
        doc_id: models[fold_by_id[doc_id]].loss(text) for doc_id, text in texts.items()
    }
    assert {
        doc_id: math.log(row.perplexity) for doc_id, row in actual.items()
    } == pytest.approx(expected, abs=1e-5)
    assert math.log(actual[0].max_perplexity) == pytest.approx(
        max(expected.values()), abs=0.0011
    )


def test_trusted_duplicates_do_not_raise_threshold(spark):
    rng = random.Random(5)
    clean_texts = {doc_id: generate_text(rng, 150) for doc_id in range(120)}
    # Deliberately corrupted: near-duplicates have two words replaced, and the low-quality text has most replaced.
    duplicates = {
        doc_id: perturb_text(rng, clean_texts[0], 2 * (doc_id % 2))
        for doc_id in range(120, 300)
    }
    low_quality_texts = {-1: perturb_text(rng, generate_text(rng, 150), 400)}
    trusted_df = create_small_dataframe(
        spark, [(doc_id,) for doc_id in clean_texts | duplicates], "doc_id long"
    )
    baseline, actual = (
        collect_by_id(
            classify_quality(
                create_documents_df(
                    spark, clean_texts | low_quality_texts | extra_texts
                ),
                trusted_df,
            )
        )
        for extra_texts in ({}, duplicates)
    )
    assert {doc_id: actual[doc_id] for doc_id in baseline} == baseline
    assert {doc_id for doc_id, row in actual.items() if row.kept} == {
        *clean_texts,
        *duplicates,
    }


def test_short_texts_use_threshold_from_short_trusted_texts(spark):
    rng = random.Random(6)
    rows = [
        (doc_id, generate_text(rng, 150, lang), lang)
        for doc_id, lang in enumerate(["xx", "yy"] * 50)
    ]
    rows += [
        (doc_id, generate_text(rng, rng.randrange(8, 20)), "xx")
        for doc_id in range(100, 300)
    ]
    garbled = "ka#! lo#! mi#! bre#! gau#! zin#! wo#! nu#!"  # Deliberately corrupted
    short_rows = [
        (-1, garbled, "xx"),
        (-2, garbled, "yy"),
        (-3, "ka lo mi nu pe", "xx"),
        (-4, "bre gau zin wo fi", "yy"),
    ]
    trusted_df = create_small_dataframe(
        spark, [(doc_id,) for doc_id, _, _ in rows], "doc_id long"
    )
    actual = collect_by_id(
        classify_quality(create_documents_df(spark, [*rows, *short_rows]), trusted_df)
    )
    assert [actual[doc_id].kept for doc_id, _, _ in short_rows] == [
        False,
        False,
        True,
        True,
    ]
    assert all(row.max_perplexity for row in actual.values())


def test_rejects_low_quality_and_keeps_high_quality_held_out_text(spark):
    data_dir = get_data_dir("sf0.1")
    trusted_df = queries.trusted_documents(spark, data_dir).filter("doc_id % 2 = 0")
    predictions_df = classify_quality(
        queries.read(spark, data_dir, "documents"), trusted_df
    ).filter("doc_id % 2 = 1")
    labelled_df = predictions_df.join(queries.read(spark, data_dir, "labels"), "doc_id")
    keep_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.35


@pytest.mark.parametrize(
    ("hot_ngrams", "broadcast_words"), [(0, 10**6), (400, 10**6), (400, 20), (0, 0)]
)
def test_loss_differences_match_reference_models(
    spark, configure, hot_ngrams, broadcast_words
):
    configure(WINDOW_ROW_LIMIT.setting, 50 * broadcast_words + 10)
    rng = random.Random(4)
    target_texts = [None, *(generate_text(rng, 100) for _ in range(30))]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, 100, lang) for lang in ["xx", "yy", "yy"] * 20),
    ]
    docs_df = create_documents_df(spark, dict(enumerate(texts)))
    models = MatchedModels.train(
        create_documents_df(spark, dict(enumerate(target_texts))),
        docs_df,
        broadcast_words,
    )
    actual = collect_by_id(models.score(docs_df, hot_ngrams))
    counts = Counter(word for text in [*target_texts, *texts] for word in words(text))
    vocabulary = {word for word, count in counts.items() if count > 1}
    assert (
        len(models.vocabulary.common.value) <= broadcast_words
        and models.vocabulary.size == len(vocabulary) + 257
    )
    target_loss = build_reference_bigram_loss(target_texts, vocabulary)
    background_loss = build_reference_bigram_loss(texts, vocabulary)
    for doc_id, text in enumerate(texts):
        expected = (
            len(words(text)),
            target_loss(text),
            background_loss(text),
            target_loss(text) - background_loss(text),
        )
        assert actual[doc_id][1:] == pytest.approx(expected, abs=1e-5)


def test_background_model_distinguishes_words_missing_from_target(spark):
    docs_df = create_documents_df(
        spark, {1: "kalo", 2: "milo", 3: "kalo " * 20 + "milo"}
    )
    actual = collect_by_id(
        cross_entropy_difference(
            docs_df, create_documents_df(spark, {1: "nu pe nu pe"})
        )
    )
    assert actual[1].target_loss == actual[2].target_loss
    assert actual[1].background_loss != pytest.approx(actual[2].background_loss)


def test_low_quality_text_is_least_similar_to_conversations(spark):
    data_dir = get_data_dir("sf0.1")
    scored_df = queries.conversation_likeness(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    assert roc_area(*zip(*scored_df.selectExpr("1 - quality", "score").collect())) > 0.9


def test_empty_inputs_and_duplicate_rows(spark):
    empty_df = create_documents_df(spark, {})
    duplicates_df = create_documents_df(
        spark, [(1, "a b"), (1, "a b"), (2, "a b"), (None, "c")]
    )
    assert (
        classify_quality(empty_df, empty_df).collect()
        == cross_entropy_difference(empty_df, duplicates_df).collect()
        == []
    )
    actual = collect_by_id(cross_entropy_difference(duplicates_df, empty_df))
    assert actual.keys() == {1, 2} and actual[1].score == actual[2].score
    assert actual[1].target_loss == pytest.approx(math.log(257 + len(["a", "b"])))
