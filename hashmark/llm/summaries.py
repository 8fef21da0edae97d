"""Bounded-size summaries of arbitrarily large tables."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, log2, when

from hashmark.llm.arrays import matrix_to_binary_array, flatten_bytes, mix64
from hashmark.llm.checkpoints import freeing_shuffles

BANDS_PER_OCTAVE = 8

# Multiply-shift hashing: the top bits of a key times this odd constant select one of the filter's bit patterns.
_MIXER, _PATTERN_BITS = 0x2545F4914F6CDD1D, 12


def compute_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return the number of `observations` and the named quantiles of `value` per key, rounded up to a multiple of 0.001.

    Rows are counted per bucket before the shuffle, so hot keys cause no skew and row order doesn't affect the result.
    """
    counts = df.groupBy(*keys, (ceil(value * 1000) / 1000).alias("value")).count()
    window = Window.partitionBy(*keys)
    cdf = counts.withColumn(
        "share",
        F.sum("count").over(window.orderBy("value")) / F.sum("count").over(window),
    )
    quantiles = [
        F.min(when(col("share") >= p, col("value"))).alias(name)
        for name, p in probabilities.items()
    ]
    return cdf.groupBy(*keys).agg(F.sum("count").alias("observations"), *quantiles)


def collect_most_frequent(df: DataFrame, limit: int) -> pa.Table:
    """Collect the rows with the highest `frequency`, taking as many whole log-frequency bands as fit in `limit` rows."""
    band = floor(BANDS_PER_OCTAVE * log2("frequency"))
    top_bands = select_top_bands(df.groupBy(band).count().collect(), limit)
    return df.filter(band >= top_bands[-1] if top_bands else lit(False)).toArrow()


def select_top_bands(band_sizes: Iterable[tuple[int, int]], limit: int) -> list[int]:
    """Given (band, size) pairs, return the highest bands whose total size is within `limit`, in descending order."""
    bands = sorted(band_sizes, reverse=True)
    return [
        band
        for (band, _), total in zip(bands, accumulate(size for _, size in bands))
        if total <= limit
    ]


class BloomFilter:
    """A broadcast Bloom filter of at most 16 MB, used to prefilter rows before an exact join. It has no false negatives.

    Each key sets a few bits in one 64-bit slot, and fewer as the load factor rises. At 8 `bits_per_key`, the false
    positive rate is about 4%. If the `key` column holds binary packed rows, set `packed_keys` to the approximate key count.
    """

    BITS_PER_KEY = 64
    MAX_BITS = 1 << 27
    MAX_MARKS = 4
    # Each task builds a partial bitmap from its keys, and these are merged in chunks of this size.
    PIECE_BYTES = 1 << 13

    def __init__(
        self,
        df: DataFrame,
        key: str,
        packed_keys: int | None = None,
        bits_per_key: int = BITS_PER_KEY,
    ):
        is_packed = packed_keys is not None
        n_keys = packed_keys if is_packed else df.count()
        n_bits = min(self.MAX_BITS, bits_per_key * (n_keys + 1))
        n_hashes = np.clip(n_bits // (n_keys + 1) // 2, 1, self.MAX_MARKS)
        bit_positions = (
            mix64(np.arange(n_hashes << _PATTERN_BITS, dtype=np.uint64)).reshape(
                n_hashes, -1
            )
            & 63
        )
        self._slots = (n_bits - 1) // 64 | 1
        self._patterns = np.bitwise_or.reduce(1 << bit_positions)
        chunk_bytes = min(self.PIECE_BYTES, 8 * self._slots)
        shape = (math.ceil(8 * self._slots / chunk_bytes), chunk_bytes)
        schema = "piece long, marks binary"

        def build_partial_bitmap(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_bitmap = np.zeros(shape, np.uint8)
            for batch in batches:
                keys = (
                    flatten_bytes(batch[key])[0].view(np.int64)
                    if is_packed
                    else batch[key].to_numpy()
                )
                np.bitwise_or.at(
                    partial_bitmap.ravel().view(np.uint64), *self._marks_of(keys)
                )
            chunk_ids = np.flatnonzero(partial_bitmap.any(axis=1))
            yield pa.record_batch(
                [chunk_ids, matrix_to_binary_array(partial_bitmap[chunk_ids])],
                ["piece", "marks"],
            )

        def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            merged = {}
            for batch in batches:
                for chunk_id, bits in zip(
                    batch["piece"].to_pylist(),
                    flatten_bytes(batch["marks"])[0].reshape(-1, chunk_bytes),
                ):
                    merged[chunk_id] = merged.get(chunk_id, 0) | bits
            if merged:
                yield pa.record_batch(
                    [
                        list(merged),
                        matrix_to_binary_array(np.array([*merged.values()])),
                    ],
                    ["piece", "marks"],
                )

        partial_chunks = df.select(key).mapInArrow(build_partial_bitmap, schema)
        with freeing_shuffles(df.sparkSession):
            chunks = (
                partial_chunks.repartition("piece")
                .mapInArrow(merge_chunks, schema)
                .toArrow()
            )
        bitmap = np.zeros(shape, np.uint8)
        bitmap[chunks["piece"].to_numpy()] = flatten_bytes(chunks["marks"])[0].reshape(
            -1, chunk_bytes
        )
        self._bitmap = df.sparkSession.sparkContext.broadcast(
            bitmap.ravel().view(np.uint64)
        )

    def passes(self, keys: np.ndarray) -> np.ndarray:
        slots, patterns = self._marks_of(keys)
        return self._bitmap.value[slots] & patterns == patterns

    def release(self) -> None:
        """Free the bitmap on every executor. Nothing that uses this filter may be computed afterwards."""
        self._bitmap.destroy()

    def _marks_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot index and its bit mask within that slot."""
        keys = keys.astype(np.int64, copy=False)
        pattern_indices = (keys.view(np.uint64) * _MIXER) >> (64 - _PATTERN_BITS)
        return (
            keys - keys // self._slots * self._slots,
            self._patterns[pattern_indices.view(np.int64)],
        )
