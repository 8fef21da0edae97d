"""Pack tokenized documents into training sequences with the sum-of-squares bin packing algorithm.

A histogram counts the partially filled windows at each fill level. Each piece is placed to minimize the sum of the
squared counts. This keeps a few windows open at many levels, so later pieces tend to find an exact fit.

Documents are hash-partitioned into blocks by id, which mixes sources and evens out skew, and each block is tokenized
and packed independently. The texts are shuffled once, and the result does not depend on the input partitioning.
"""

import math
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from hashmark.llm.arrays import to_binary_array, lengths_to_offsets, to_list_array
from hashmark.llm.bpe import Encoder, SharedEncoder, Vocabulary
from hashmark.llm.documents import select_documents
from hashmark.llm.shards import corpus_bytes, sort_and_deduplicate, with_block
from hashmark.llm.words import iter_chunks

TOKEN_TYPE = np.dtype("<u4")

# A small corpus is still split into this many blocks, as long as each has enough text to pack efficiently.
SPREAD_BLOCKS = 64
MIN_BLOCK_BYTES = 1 << 20

SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, tokens binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""


class Piece(NamedTuple):
    """A span of `length` consecutive tokens from the document at index `document` in the block."""

    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    max_padding: float = 0.005,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack documents (`doc_id`, `text`) into sequences of at most `capacity` tokens, with `eos_id` after each document.

    Returns one row per sequence: `sequence_id`, `n_tokens`, `tokens` and `pieces`. `tokens` holds little-endian 32-bit
    ids, padded to the capacity unless the token count is a power of two. Each piece maps a span of a document's tokens
    to an `offset` in the sequence, and every token belongs to exactly one piece.

    A document is split only if it exceeds the capacity, or to fill the largest gaps left at the end of a block until
    the padding ratio is at most `max_padding`. With `max_padding=1`, a document that fits is never split.

    A null or empty text produces only `eos_id`. Ties between fill levels go to the fullest window. Rows that share an
    id are deduplicated, keeping the maximum text. Rows with a null id and any other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    shared_encoder = SharedEncoder(docs.sparkSession, vocabulary)

    def pack_block(block: pa.Table) -> pa.Table:
        block = sort_and_deduplicate(block)
        tokens = _tokenize(block, shared_encoder.get(), eos_id)
        packer = SumOfSquaresPacker(capacity)
        for doc_index, token_ids in enumerate(tokens):
            for start in range(0, len(token_ids), capacity):
                packer.place(
                    Piece(doc_index, start, min(capacity, len(token_ids) - start))
                )
        return _build_sequences(
            block, tokens, packer.finish(max_padding), capacity, pad_id
        )

    texts = select_documents(docs).withColumn("text", make_valid_utf8("text"))
    total_bytes = corpus_bytes(texts)
    n_blocks = max(
        1,
        math.ceil(total_bytes / block_bytes),
        min(SPREAD_BLOCKS, total_bytes // MIN_BLOCK_BYTES),
    )
    return (
        with_block(texts, n_blocks)
        .groupBy("block")
        .applyInArrow(pack_block, SEQUENCE_SCHEMA)
    )


class SumOfSquaresPacker:
    """Online bin packer that places pieces one at a time, without lookahead."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level of the best window for a piece of this length, or 0 to open a new window.

        Removing a window from a level with count n changes the sum of squares by 1 - 2n, and adding one changes it by
        2n + 1. Empty and full windows are not counted.
        """
        source_counts = self.counts[: self.capacity - length + 1]
        target_counts = self.counts[length:]
        delta = 2 * (target_counts - source_counts) + 2
        delta[0] -= 1
        delta[-1] -= 1
        delta[1:][source_counts[1:] == 0] = np.iinfo(delta.dtype).max
        return len(delta) - 1 - int(delta[::-1].argmin())

    def place(self, piece: Piece) -> None:
        level, window = self.best_level(piece.length), []
        if level:
            window = self._windows[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        self._windows[level + piece.length].append(window)
        if level + piece.length < self.capacity:
            self.counts[level + piece.length] += 1

    def finish(self, max_padding: float) -> list[list[Piece]]:
        """Return all windows, merging the emptiest into the next emptiest while padding exceeds `max_padding`."""
        full = self._windows.pop(self.capacity, [])
        partial = deque(
            window for level in sorted(self._windows) for window in self._windows[level]
        )
        padding = sum(self.capacity - _count_tokens(window) for window in partial)
        while padding >= self.capacity and padding > max_padding * self.capacity * (
            len(full) + len(partial)
        ):
            for doc_index, start, length in partial.popleft():
                while length:
                    free_space = self.capacity - _count_tokens(partial[0])
                    n_moved = min(free_space, length)
                    partial[0].append(Piece(doc_index, start, n_moved))
                    start, length = start + n_moved, length - n_moved
                    if n_moved == free_space:
                        full.append(partial.popleft())
            padding -= self.capacity
        return [*full, *partial]


def _count_tokens(window: list[Piece]) -> int:
    return sum(piece.length for piece in window)


def _tokenize(block: pa.Table, encoder: Encoder, eos_id: int) -> list[np.ndarray]:
    tokens = []
    for chunk in iter_chunks([block]):
        token_ids, offsets = encoder.encode(chunk["text"])
        tokens += np.split(
            np.insert(token_ids, offsets[1:], eos_id),
            lengths_to_offsets(np.diff(offsets) + 1)[1:-1],
        )
    return tokens


def _build_sequences(
    block: pa.Table,
    tokens: list[np.ndarray],
    windows: list[list[Piece]],
    capacity: int,
    pad_id: int,
) -> pa.Table:
    token_counts, piece_counts = np.array(
        [(_count_tokens(window), len(window)) for window in windows]
    ).T
    doc_indices, starts, lengths = np.array(
        [piece for window in windows for piece in window]
    ).T
    offsets = lengths_to_offsets(lengths)[:-1] - np.repeat(
        lengths_to_offsets(token_counts)[:-1], piece_counts
    )
    padded_offsets = lengths_to_offsets(
        np.where(token_counts & (token_counts - 1), capacity, token_counts)
    )
    token_buffer = np.full(padded_offsets[-1], pad_id, TOKEN_TYPE)
    positions = offsets + np.repeat(padded_offsets[:-1], piece_counts)
    for doc_index, start, length, position in zip(
        doc_indices, starts, lengths, positions, strict=True
    ):
        token_buffer[position : position + length] = tokens[doc_index][
            start : start + length
        ]
    pieces = pa.StructArray.from_arrays(
        [
            block["doc_id"].to_numpy()[doc_indices],
            starts,
            lengths,
            np.array([*map(len, tokens)])[doc_indices],
            offsets,
        ],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    return pa.table(
        {
            "sequence_id": (block["block"][0].as_py() << 32) + np.arange(len(windows)),
            "n_tokens": token_counts,
            "tokens": to_binary_array(
                token_buffer.view(np.uint8), padded_offsets * TOKEN_TYPE.itemsize
            ),
            "pieces": to_list_array(pieces, lengths_to_offsets(piece_counts)),
        }
    )
