"""Test that Kneser-Ney training and scoring work the same at any scale, and slices shuffle only the data they need."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hashmark.llm import kneser_ney
from hashmark.llm.perplexity import KneserNey
from hashmark.llm.summaries import BloomFilter
from tests.llm.corpus import create_documents_df, generate_text


def test_rare_word_is_shuffled_to_only_one_slice(spark, monkeypatch, shuffled_bytes):
    # Synthetic corpus in which every word is unique.
    docs_df = create_documents_df(
        spark,
        {
            doc_id: " ".join(f"w{doc_id}-{position}" for position in range(2000))
            for doc_id in range(30)
        },
    )
    KneserNey.train(docs_df, order=2)
    unsliced_bytes = sum(shuffled_bytes)
    shuffled_bytes.clear()
    monkeypatch.setattr(kneser_ney, "TEXT_BYTES_PER_SLICE", 100_000)
    KneserNey.train(docs_df, order=2)
    assert 0 < sum(shuffled_bytes) < 1.2 * unsliced_bytes


def test_counts_ngrams_in_parallel_with_few_shards(spark, monkeypatch):
    rng = random.Random(1)
    original_counted = kneser_ney._counted
    partition_counts = []

    def counted_spy(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_counted(df, *args)

    monkeypatch.setattr(kneser_ney, "_counted", counted_spy)
    KneserNey.train(
        create_documents_df(
            spark, {doc_id: generate_text(rng, 30) for doc_id in range(40)}
        ),
        order=1,
    )
    assert partition_counts == [min(2, spark.sparkContext.defaultParallelism)]


@pytest.mark.parametrize(
    ("max_bits", "most"), [(BloomFilter.MAX_BITS, 0.05), (20_000, 0.42)]
)
def test_small_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_bits, most
):
    monkeypatch.setattr(BloomFilter, "MAX_BITS", max_bits)
    keys = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 50_000)
    keys_df = spark.createDataFrame(pa.table({"key": keys[:10_000]}))
    matches = BloomFilter(keys_df, "key", bits_per_key=8).passes(keys)
    assert matches[:10_000].all() and matches[10_000:].mean() < most
