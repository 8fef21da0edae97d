"""Test that training and applying a large Kneser-Ney model in slices bounds disk usage without changing losses."""

import random

import pytest

from hashmark.llm import kneser_ney, ngrams
from hashmark.llm.perplexity import KneserNey
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)


@pytest.mark.parametrize("order", [2, 3])
def test_slicing_reduces_peak_shuffle_size(
    spark, configure, monkeypatch, shuffled_bytes, order
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(1)
    train_df = create_documents_df(
        spark,
        [
            (doc_id, generate_text(rng, 400, lang), lang)
            for doc_id, lang in enumerate(["xx", "yy"] * 50)
        ],
    )
    docs_df = create_documents_df(
        spark,
        dict(
            enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 200) for _ in range(50))])
        ),
    )

    def compute_losses_and_peak_shuffle():
        shuffled_bytes.clear()
        return collect_by_id(
            KneserNey.train(train_df, order).losses(
                docs_df.union(docs_df), hot_ngrams=50
            )
        ), max(shuffled_bytes)

    expected, unsliced_bytes = compute_losses_and_peak_shuffle()
    monkeypatch.setattr(kneser_ney, "TEXT_BYTES_PER_SLICE", 1)
    monkeypatch.setattr(ngrams, "KEYS_PER_SLICE", 1)
    actual, sliced_bytes = compute_losses_and_peak_shuffle()
    assert actual == expected and 0 < sliced_bytes < unsliced_bytes / 2
