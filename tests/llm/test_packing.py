"""Test the bin-packing heuristic against exhaustive search, and packed sequences against the tokenizer."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hashmark.llm import queries
from hashmark.llm.bpe import Vocabulary
from hashmark.llm.packing import Piece, SumOfSquaresPacker, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    vocabulary_path,
)
from tests.support import get_data_dir

TOKENIZER_PATH = vocabulary_path(queries.PACKING_VOCABULARY)
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))


def encode_with_eos(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [1]


def test_placement_minimizes_sum_of_squares():
    rng, packer, levels = random.Random(1), SumOfSquaresPacker(20), []

    def simulate_placement(level, length):
        new_levels = [*levels, 0, level + length]
        new_levels.remove(level)
        return [fill for fill in new_levels if 0 < fill < 20]

    for doc_id in range(2000):
        length = rng.choice([3, 4, 7, 9, 11, 12, 20])
        candidate_levels = {level for level in [0, *levels] if level + length <= 20}
        best_level = min(
            candidate_levels,
            key=lambda level: (
                sum(n * n for n in Counter(simulate_placement(level, length)).values()),
                -level,
            ),
        )
        assert packer.best_level(length) == best_level
        packer.place(Piece(doc_id, 0, length))
        levels = simulate_placement(best_level, length)


@pytest.mark.parametrize(
    ("max_padding", "windows", "uncut"), [(1.0, 100, True), (0.0, 60, False)]
)
def test_splits_pieces_only_to_meet_padding_limit(max_padding, windows, uncut):
    packer = SumOfSquaresPacker(10)
    for doc_id in range(100):
        packer.place(Piece(doc_id, 0, 6))
    packed = packer.finish(max_padding)
    tokens = [
        (piece.document, piece.start + n)
        for window in packed
        for piece in window
        for n in range(piece.length)
    ]
    assert sorted(tokens) == [(doc_id, n) for doc_id in range(100) for n in range(6)]
    assert (len(packed), sum(map(len, packed)) == 100) == (windows, uncut)


def test_every_token_is_packed_once_under_any_partitioning(spark):
    rng = random.Random(2)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(rng, 30_000),
                *(generate_text(rng, rng.randrange(60)) for _ in range(300)),
            ]
        )
    )
    docs_df = create_documents_df(
        spark, [*texts.items(), (3, texts[3]), (3, "a lesser text"), (None, "no id")]
    )
    packed, packed_repartitioned = (
        sorted(
            pack_documents(
                df,
                Vocabulary.from_json(TOKENIZER_PATH),
                1,
                100,
                pad_id=7,
                block_bytes=100_000,
            ).collect()
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    assert packed == packed_repartitioned and len(
        {row.sequence_id for row in packed}
    ) == len(packed)
    pieces_by_doc = defaultdict(dict)
    for row in packed:
        tokens = np.frombuffer(row.tokens, "<u4").tolist()
        offset = 0
        assert tokens[row.n_tokens :] == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (100 - row.n_tokens)
        )
        for piece in row.pieces:
            assert (
                piece.offset == offset
                and piece.start not in pieces_by_doc[piece.doc_id]
            )
            pieces_by_doc[piece.doc_id][piece.start] = tokens[
                offset : (offset := offset + piece.length)
            ]
        assert offset == row.n_tokens <= 100
    reassembled = {
        doc_id: [token for start in sorted(pieces) for token in pieces[start]]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reassembled == {
        doc_id: encode_with_eos(text) for doc_id, text in texts.items()
    }


def test_empty_input(spark):
    assert (
        pack_documents(
            create_documents_df(spark, {}), Vocabulary.from_json(TOKENIZER_PATH), 1
        ).collect()
        == []
    )


def test_packing_query_checksums_and_padding(spark):
    data_dir = get_data_dir("sf0.01")
    token_ids = {
        doc.doc_id: encode_with_eos(doc.text)
        for doc in queries.read(spark, data_dir, "documents").collect()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        doc_tokens = np.array(token_ids[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(doc_tokens),
            zlib.crc32(doc_tokens[piece.start :][: piece.length]),
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert (
        total_tokens
        == sum(map(len, token_ids.values()))
        > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})
    )
