"""Test the pipeline on sample documents with injected duplicates, repeated passages and low-quality text."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hashmark.llm import queries
from hashmark.session import create_small_dataframe
from hashmark.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    perturb_text,
    vocabulary_path,
    with_conflicting_columns,
    words,
)
from tests.support import get_data_dir

DATA_DIR = get_data_dir("sf0.01")
ORIGINAL, COPY, NEAR_COPY, QUOTING, GARBLED, STUTTERING, LONG, UNLABELLED = range(
    10**6, 10**6 + 8
)


def run_stages(spark, docs_df):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, DATA_DIR), name)
    return results


@pytest.fixture(scope="module")
def planted(spark):
    docs_df = queries.read(spark, DATA_DIR, "documents")
    rng = random.Random(1)
    english_df = (
        docs_df.join(queries.trusted_documents(spark, DATA_DIR), "doc_id")
        .filter("lang = 'en'")
        .orderBy("doc_id")
    )
    word_pool = [word for doc in english_df.collect() for word in words(doc.text)]
    original_text, other_text, long_text, unlabelled_text = (
        " ".join(rng.choices(word_pool, k=length)) for length in (400, 300, 60_000, 99)
    )
    texts = {
        ORIGINAL: original_text,
        COPY: original_text,
        NEAR_COPY: perturb_text(rng, original_text, 4),
        QUOTING: f"{other_text}\n{' '.join(words(original_text)[100:160])}",
        GARBLED: other_text.replace(" ", "%%% "),
        STUTTERING: "the of and " * 100,
        LONG: long_text,
    }
    rows = [
        (doc_id, text, "en", "test", 0)
        for doc_id, text in [
            *texts.items(),
            (ORIGINAL, original_text),
            (None, other_text),
        ]
    ]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([unlabelled_text, *EDGE_CASE_TEXTS], UNLABELLED)
    ]
    docs_df = with_conflicting_columns(
        docs_df.union(create_small_dataframe(spark, rows, docs_df.schema))
    )
    return docs_df, texts, run_stages(spark, docs_df)


def test_each_stage_removes_expected_content(planted):
    docs_df, texts, results = planted
    remaining_rows = {
        name: results[name].filter(f"doc_id >= {ORIGINAL}").sort("doc_id").collect()
        for name in list(results)[:-1]
    }
    remaining_ids = {
        name: [row.doc_id for row in rows] for name, rows in remaining_rows.items()
    }
    assert all(results[name].dtypes == docs_df.dtypes for name in remaining_rows)
    assert (
        GARBLED not in remaining_ids["quality_classifier"]
        and STUTTERING in remaining_ids["quality_classifier"]
    )
    assert remaining_ids["quality_rules"] == [
        ORIGINAL,
        ORIGINAL,
        COPY,
        NEAR_COPY,
        QUOTING,
        LONG,
        UNLABELLED,
    ]
    assert (
        remaining_ids["jaccard_join"]
        == remaining_ids["substring_dedup"]
        == [ORIGINAL, QUOTING, LONG, UNLABELLED]
    )
    original_doc, quoting_doc, long_doc, _ = remaining_rows["substring_dedup"]
    assert (original_doc.text, long_doc.text) == (texts[ORIGINAL], texts[LONG])
    assert words(quoting_doc.text) == words(texts[QUOTING])[:300]
    assert (quoting_doc.n_chars, quoting_doc.kept, quoting_doc.n_words) == (
        len(quoting_doc.text),
        "other",
        "other",
    )


def test_packed_sequences_match_tokens_of_remaining_documents(planted):
    _, _, results = planted
    tokenizer = Tokenizer.from_file(str(vocabulary_path(queries.PACKING_VOCABULARY)))
    token_ids = {
        doc.doc_id: tokenizer.encode(doc.text).ids + [1]
        for doc in results["substring_dedup"].collect()
    }
    sequences = results["packing"].collect()
    for row in sequences:
        expected_tokens = [
            token
            for piece in row.pieces
            for token in token_ids[piece.doc_id][piece.start :][: piece.length]
        ]
        assert (
            np.frombuffer(row.tokens, "<u4")[: row.n_tokens].tolist() == expected_tokens
        )
    assert sum(row.n_tokens for row in sequences) == sum(map(len, token_ids.values()))


def test_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels"):
        queries.read(spark, DATA_DIR, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
