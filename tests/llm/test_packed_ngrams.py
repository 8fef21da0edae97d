"""Test that n-grams are stored and shuffled in packed batches instead of one Spark row per n-gram."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hashmark.llm import checkpoints, kneser_ney
from hashmark.llm.checkpoints import Interim
from hashmark.llm.perplexity import KneserNey
from hashmark.llm.summaries import BloomFilter
from hashmark.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df, words
from tests.llm.test_language_models import ReferenceKneserNey


@pytest.mark.parametrize("order", [3, 4])
def test_training_writes_far_fewer_rows_than_ngrams(spark, monkeypatch, order):
    rng = random.Random(1)
    original_write_and_reread = checkpoints.write_and_reread
    row_counts = []
    # Synthetic corpus: nearly all n-grams are distinct, but one hot bigram dominates every text.
    texts = [
        " ".join(
            f"of the w{rng.randrange(9000)} w{rng.randrange(900)}" for _ in range(500)
        )
        for _ in range(63)
    ]
    train_texts = [*texts[3:], None, "of"]
    eval_texts = [*texts[:4], *EDGE_CASE_TEXTS]

    def write_and_reread_spy(*args, **kwargs):
        checkpoint_df = original_write_and_reread(*args, **kwargs)
        row_counts.append(checkpoint_df.count())
        return checkpoint_df

    monkeypatch.setattr(checkpoints, "write_and_reread", write_and_reread_spy)
    monkeypatch.setattr(kneser_ney, "TEXT_BYTES_PER_SLICE", sum(map(len, texts)) // 3)
    with Interim() as interim:
        model = KneserNey.train(
            create_documents_df(spark, dict(enumerate(train_texts))),
            order,
            interim.written,
        )
        actual = collect_by_id(
            model.losses(
                create_documents_df(spark, dict(enumerate(eval_texts))), hot_ngrams=50
            )
        )
    reference_model = ReferenceKneserNey(train_texts, order)
    assert [actual[doc_id].loss for doc_id in range(len(eval_texts))] == pytest.approx(
        list(map(reference_model.loss, eval_texts)), abs=1e-5
    )
    assert sum(row_counts) < sum(map(len, reference_model.followers.values())) / 20


def test_word_fingerprints_are_distinct_and_position_independent():
    # Synthetic words of every length that differ by one byte or only by trailing null bytes.
    distinct_words = [
        f"{'a' * prefix_length}b{'a' * suffix_length}"
        for prefix_length in range(60)
        for suffix_length in range(60 - prefix_length)
    ]
    distinct_words += ["\0" * length for length in range(1, 60)]
    texts = [" ".join(distinct_words), None, *EDGE_CASE_TEXTS, *distinct_words]
    fingerprints = Words(pa.array(texts)).fingerprints().tolist()
    expected_words = [word for text in texts for word in words(text)]
    assert (
        len(set(zip(expected_words, fingerprints, strict=True)))
        == len(set(expected_words))
        == len(set(fingerprints))
    )
    assert not len(Words(pa.array(["", None])).fingerprints())


def test_bloom_filters_from_packed_and_unpacked_keys_match(spark):
    keys = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 20_000)
    inserted_keys = np.tile(keys[:1000], 3)
    unpacked_filter = BloomFilter(
        spark.createDataFrame(pa.table({"key": inserted_keys})), "key"
    )
    packed_df = spark.createDataFrame(
        pa.table({"key": [chunk.tobytes() for chunk in np.split(inserted_keys, 2)]})
    )
    matches = BloomFilter(packed_df, "key", len(inserted_keys)).passes(keys)
    assert (
        matches[:1000].all()
        and matches[1000:].mean() < 0.01
        and (matches == unpacked_filter.passes(keys)).all()
    )
