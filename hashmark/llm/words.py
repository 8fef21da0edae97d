"""Vectorized word tokenization and n-gram hashing.

Throughout this subpackage, a word is a run of characters other than ASCII whitespace. Case and punctuation are preserved.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, split

from hashmark.llm.arrays import (
    ArrowColumn,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_row_indices,
    mix64,
    chunk_ranges,
)

WHITESPACE = r"[\x20\x09-\x0D]"

# A task processes this much text at a time, which bounds the size of its intermediate arrays.
CHUNK_BYTES = 2 << 20

# Longer words are rare, and are fingerprinted individually.
_SHORT_WORD_BYTES = 48
_LENGTH_SEEDS = mix64(np.arange(_SHORT_WORD_BYTES + 1, dtype=np.uint64))
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

ArrowRows = pa.RecordBatch | pa.Table


def split_words(text: Column) -> Column:
    """Split a text into an array of words. A null text gives an empty array."""
    return array_remove(split(coalesce(text, lit("")), WHITESPACE), "")


def iter_chunks(
    batches: Iterable[ArrowRows], chunk_bytes: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[ArrowRows]:
    """Slice batches into chunks with about `chunk_bytes` of data in `column`. Larger values are not split."""
    for batch in batches:
        for start, stop in chunk_ranges(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), chunk_bytes
        ):
            yield batch.slice(start, stop - start)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    `starts` and `stops` are each word's byte offsets in `data`; text i has the words `bounds[i]:bounds[i + 1]`.
    """

    def __init__(self, texts: ArrowColumn):
        self.data, self.byte_bounds = flatten_bytes(texts)
        self._in_word = ~is_whitespace(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_numbers(self) -> np.ndarray:
        return offsets_to_row_indices(self.bounds)

    def positions(self) -> np.ndarray:
        """Return each word's position within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    def starts_window(self, length: int) -> np.ndarray:
        """Return a mask of the words where a `length`-word window can start without crossing a text boundary."""
        return np.arange(length, len(self) + length) <= np.repeat(
            self.bounds[1:], self.counts
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        words = to_binary_array(
            self.data[self._in_word], lengths_to_offsets(self.stops - self.starts)
        ).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[words.indices.to_numpy()]

    def fingerprints(self) -> np.ndarray:
        """Hash each word in NumPy, eight bytes at a time, for frequently read texts. The values differ from `hashes`."""
        uint64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        lengths = self.stops - self.starts

        def update_hash(
            state: np.ndarray, starts: np.ndarray, n_remaining: np.ndarray
        ) -> np.ndarray:
            return mix64(
                state
                ^ (uint64_view[starts] & _BYTE_MASKS.take(n_remaining, mode="clip"))
            )

        hashes = update_hash(
            _LENGTH_SEEDS.take(lengths, mode="clip"), self.starts, lengths
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            hashes[pending] = update_hash(
                hashes[pending],
                self.starts[pending] + offset,
                lengths[pending] - offset,
            )
            pending = pending[lengths[pending] > offset + 8]
        long_words = (
            self.data[start:stop]
            for start, stop in zip(self.starts[pending], self.stops[pending])
        )
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_words), np.uint64
        )
        return hashes


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    """Hash the `length`-word window at each start index. Different seeds give independent hashes."""
    total = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(
        np.random.PCG64(seed).random_raw(length) | np.uint64(1)
    ):
        total += word_hashes[offset:][starts] * multiplier
    return mix64(total)
