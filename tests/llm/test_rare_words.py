"""Tests that a vocabulary too large to broadcast is joined to the documents once for both training and scoring."""

import random

from hashmark.llm.cross_entropy import SharedVocabulary, cross_entropy_difference
from tests.llm.corpus import collect_by_id, create_documents_df


def test_rare_words_are_joined_to_documents_once(spark, monkeypatch):
    docs_df = create_documents_df(
        spark,
        [(1, "ka lo ka lo mi"), (1, "ka lo ka lo mi"), (2, "nu pe lo ra"), (3, None)],
    )
    target_df = create_documents_df(spark, {1: "nu pe nu pe"})
    with_rare_words = SharedVocabulary.with_rare_words
    join_row_counts = []
    expected = collect_by_id(cross_entropy_difference(docs_df, target_df))

    def spy_with_rare_words(vocabulary, write, *dfs):
        join_row_counts.extend(df.count() for df in dfs if vocabulary.rare is not None)
        return with_rare_words(vocabulary, write, *dfs)

    monkeypatch.setattr(SharedVocabulary, "with_rare_words", spy_with_rare_words)
    assert (
        collect_by_id(cross_entropy_difference(docs_df, target_df, broadcast_words=0))
        == expected
    )
    assert join_row_counts == [1, 4]


def test_rare_word_join_does_not_shuffle_document_text(
    spark, configure, shuffled_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(1)
    # Synthetic data: every text ends in one long, incompressible word.
    texts = {
        doc_id: f"w{doc_id // 2} w{doc_id // 3} ka lo ka {rng.randbytes(10_000).hex()}"
        for doc_id in range(100)
    }
    docs_df = create_documents_df(spark, texts)
    target_df = create_documents_df(spark, {1: "ka lo w1 ka lo w1"})
    assert collect_by_id(
        cross_entropy_difference(docs_df, target_df, 2)
    ) == collect_by_id(cross_entropy_difference(docs_df, target_df))
    assert 0 < max(shuffled_bytes) < sum(map(len, texts.values())) / 10
