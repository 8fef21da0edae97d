"""Test BPE encoding against tiktoken and tokenizers, and round-trip decoding."""

import base64
import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hashmark.llm import bpe, queries
from hashmark.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    vocabulary_path,
)
from tests.support import get_data_dir

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.1aé日🙂€",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text()


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_ranks(vocabulary_path(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def expected_ids():
    lines = vocabulary_path(queries.MULTILINGUAL_RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder(spark, vocabulary):
    return bpe.SharedEncoder(spark, vocabulary).get()


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_segmented_encoding_matches_tiktoken(encoder, expected_ids, texts):
    ids, bounds = encoder.encode(pa.array(texts))
    assert [ids[start:stop].tolist() for start, stop in zip(bounds, bounds[1:])] == [
        *map(expected_ids, texts)
    ]


def test_full_cache_does_not_change_encoding(encoder, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_BYTES", 0)
    text = generate_text(random.Random(1), 500)
    assert [encoder.encode(pa.array([text]))[0].tolist() for _ in range(2)] == [
        expected_ids(text)
    ] * 2


def test_round_trips_edge_case_long_and_duplicate_rows(spark, vocabulary, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "again", generate_text(random.Random(2), 400_000, "yy")]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (len(EDGE_CASE_TEXTS), "again")]
    ).withColumnRenamed("key", "ids")
    decoded = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert len(decoded) == len(texts) + 1
    for row in decoded:
        text = texts[row.doc_id] or ""
        assert (row.ids, row.text, row.pending, row["a.b"]) == (
            expected_ids(text),
            text,
            b"",
            "other",
        )


def test_invalid_utf8_becomes_replacement_characters(spark, vocabulary):
    corrupted_df = spark.sql(
        "SELECT CAST(X'61FF62' AS string) AS text"
    )  # Deliberately invalid UTF-8
    assert bpe.round_trip(corrupted_df, vocabulary).first().text == "a\ufffdb"


def test_offsets_match_reference_tokenizer(spark):
    path = vocabulary_path(queries.PACKING_VOCABULARY)
    texts = ["naïve  日本語 🙂!\n", "", "plain words"]
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.post_processor = None
    encoded = collect_by_id(
        bpe.encode(
            create_documents_df(spark, dict(enumerate(texts))),
            bpe.Vocabulary.from_json(path),
            offsets=True,
        )
    )
    for doc_id, text in enumerate(texts):
        assert [*map(tuple, encoded[doc_id].offsets)] == tokenizer.encode(text).offsets


def test_decodes_split_characters_and_unknown_ids(spark, vocabulary):
    lead_id, continuation_id, ascii_id = (
        vocabulary.token_bytes().index(bytes([byte])) for byte in "éa".encode()
    )
    cases = [
        [lead_id, continuation_id],
        [ascii_id, lead_id],
        [continuation_id, ascii_id],
        [ascii_id, None, -1, 10**6],
        None,
    ]
    decoded = collect_by_id(
        bpe.decode(
            create_small_dataframe(spark, enumerate(cases), "n int, ids array<int>"),
            vocabulary,
        )
    )
    expected = [
        ("é", b""),
        ("a", b"\xc3"),
        ("\ufffda", b""),
        ("a" + "\ufffd" * 3, b""),
        ("", b""),
    ]
    assert [
        (decoded[n].text, decoded[n].pending) for n in range(len(cases))
    ] == expected


def test_empty_input(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, {}), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_json(vocabulary_path("word_bpe_49k.json"))


def test_round_trip_query_returns_expected_digests(spark, expected_ids):
    data_dir = get_data_dir("sf0.001")
    actual = collect_by_id(queries.token_round_trip(spark, data_dir))
    for doc in queries.read(spark, data_dir, "documents").collect():
        ids = expected_ids(doc.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc.text)
        ]
        assert actual[doc.doc_id] == (doc.doc_id, len(ids), *digests)
