"""Test that the quality classifier uses one Python worker per task and reads packed rows in small batches."""

import random

import pytest
from pyspark.sql import DataFrameWriter

from hashmark.llm import perplexity
from hashmark.llm.perplexity import classify_quality
from hashmark.session import create_small_dataframe
from tests.llm.corpus import create_documents_df, generate_text


def count_chained_python_operators(plan) -> int:
    """Return the maximum number of Python operators chained in one task in a physical plan's final stage."""
    if "Exchange" in plan.nodeName():
        return 0
    child_counts = (
        count_chained_python_operators(plan.children().apply(i))
        for i in range(plan.children().size())
    )
    return (plan.nodeName() == "MapInArrow") + max(child_counts, default=0)


def test_tasks_use_one_worker_and_small_read_batches(spark, monkeypatch):
    rng = random.Random(1)
    original_parquet = DataFrameWriter.parquet
    operator_counts = []
    batch_sizes = []

    def parquet_spy(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan()
        operator_counts.append(
            count_chained_python_operators(
                plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
            )
        )
        if operator_counts[-1]:
            batch_sizes.append(
                int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize"))
            )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    docs_df = create_documents_df(
        spark, {doc_id: generate_text(rng, 30) for doc_id in range(40)}
    )
    assert classify_quality(docs_df, docs_df).count() == 40
    assert max(operator_counts) == 1 and max(batch_sizes) <= 128
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "4096"


@pytest.mark.parametrize(("slots", "most"), [(2, 1500), (10**6, 200)])
def test_bitmap_prefilter_keeps_each_requested_id_once(spark, monkeypatch, slots, most):
    monkeypatch.setattr(perplexity, "MAX_BITMAP_SLOTS", slots)
    requested_ids = range(-1000, 1000, 20)
    ids_df = create_small_dataframe(
        spark,
        [(doc_id,) for doc_id in [*requested_ids, *requested_ids, None]],
        "doc_id int",
    )
    matched_ids = [
        row.doc_id
        for row in perplexity._prefilter_by_ids(
            spark.range(-1000, 1000).toDF("doc_id"), ids_df
        ).collect()
    ]
    assert (
        set(requested_ids) <= set(matched_ids)
        and len(set(matched_ids)) == len(matched_ids) < most
    )
