"""Test that per-shard scores aggregate to one row per document, regardless of shard and batch counts."""

import random

from hashmark.llm import ngrams
from hashmark.llm.cross_entropy import MatchedModels
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text


def test_aggregates_shard_scores_to_one_row_per_document(spark, monkeypatch):
    rng = random.Random(1)
    docs_df = create_documents_df(
        spark, {doc_id: generate_text(rng, 200) for doc_id in range(100)}
    )
    models = MatchedModels.train(docs_df, docs_df)
    expected = collect_by_id(models.score(docs_df))
    original_map_in_arrow = type(docs_df).mapInArrow
    row_count = spark.sparkContext.accumulator(0)

    def map_in_arrow_spy(df, func, schema):
        def count_output_rows(batches):
            for batch in func(batches):
                row_count.add(len(batch))
                yield batch

        return original_map_in_arrow(
            df, count_output_rows if schema.startswith("doc_id long") else func, schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr(ngrams, "KEYS_PER_SHARD", 20)
    monkeypatch.setitem(
        ngrams.SMALL_BATCH_CONF,
        "spark.sql.adaptive.coalescePartitions.enabled",
        "false",
    )
    monkeypatch.setitem(
        ngrams.SMALL_BATCH_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"
    )
    assert collect_by_id(models.score(docs_df, hot_ngrams=0)) == expected
    assert row_count.value == 100
