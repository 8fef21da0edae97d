"""Partition a corpus, and the keys derived from it, into groups that fit in one task regardless of corpus size.

A *block* is a set of whole documents, hash-partitioned by id. A *shard* is a set of keys, hash-partitioned by key.
Entries are exchanged between them as *packed rows*: one row of arrays per source and destination, which is much
cheaper for Spark to shuffle than one row per entry.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull

from hashmark.llm.arrays import (
    to_binary_array,
    flatten_lists,
    flatten_bytes,
    to_list_array,
    mix64,
    run_start_mask,
)

# Per-row memory overhead on top of the text, so that a corpus of tiny texts still gets enough blocks.
ROW_BYTES = 64
# A task packs about this many entries at a time, to amortize the cost of one row per destination.
ENTRIES_PER_BATCH = 1 << 18
# Spark reads stored rows in batches of thousands, so cap the number of entries in a binary packed row.
ENTRIES_PER_ROW = 1 << 9
# Even with that cap, Spark's default batch of 4,096 wide packed rows takes about 100 MB per task.
PACKED_READ_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "64"}

# Equal-length arrays, keyed by column name.
Entries = dict[str, np.ndarray]


def corpus_bytes(docs: DataFrame) -> int:
    """Return the total size of the texts in bytes, including per-row overhead. Triggers one scan."""
    return docs.agg(F.sum(zeroifnull(octet_length("text")) + ROW_BYTES)).first()[0] or 0


def get_corpus_shard_count(docs: DataFrame, block_bytes: int) -> int:
    """Return the shard count: one per `block_bytes` of text, and at least one per shuffle partition."""
    return get_shard_count(docs.sparkSession, corpus_bytes(docs), block_bytes)


def get_shard_count(spark: SparkSession, size: int, shard_size: int) -> int:
    """Return the shard count for a known `size`: one per `shard_size`, and at least one per shuffle partition."""
    return max(
        math.ceil(size / shard_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return mix64(keys.view(np.uint64)) % np.uint64(n_shards)


def with_block(docs: DataFrame, n_blocks: int) -> DataFrame:
    return docs.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int"))


def sort_and_deduplicate(block: pa.Table) -> pa.Table:
    """Sort and deduplicate a block by `doc_id`, keeping the lexicographically greatest text regardless of input order."""
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "descending")])
    is_first = run_start_mask(sorted_block["doc_id"].to_numpy())
    return sorted_block if is_first.all() else sorted_block.filter(is_first)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Entries]:
    """Concatenate small numeric batches into arrays of about `ENTRIES_PER_BATCH` entries."""
    batches = iter(batches)
    for first in batches:
        buffered, n_entries = [first], len(first)
        while (
            n_entries < ENTRIES_PER_BATCH and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            n_entries += len(batch)
        yield {
            name: np.concatenate([batch[name].to_numpy() for batch in buffered])
            for name in first.column_names
        }


def packed_schema(destination_col: str, names: Iterable[str]) -> str:
    """Return the output schema of `pack_by_destination` for 64-bit integer entries."""
    return ", ".join(
        [f"{destination_col} int", *(f"{name} array<long>" for name in names)]
    )


def pack_by_destination(
    destination_col: str, destinations: np.ndarray, **entries: np.ndarray
) -> pa.Table:
    """Pack entries into one row of arrays per destination, keyed by `destination_col` and preserving input order."""
    order, starts = _argsort_by_destination(destinations)
    offsets = np.append(starts, len(order))
    lists = {
        name: to_list_array(values[order], offsets) for name, values in entries.items()
    }
    return pa.table(
        {destination_col: destinations[order[starts]].astype(np.int32), **lists}
    )


def unpack(packed: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten packed rows into one array per named column."""
    return [flatten_lists(packed[name])[0] for name in names]


class EntryCodec:
    """Pack arrays of the given NumPy `types` as raw bytes, which Spark shuffles without per-element processing."""

    def __init__(self, **types: type):
        self.types = types

    def schema(self, destination_col: str) -> str:
        return ", ".join(
            [f"{destination_col} int", *(f"{name} binary" for name in self.types)]
        )

    def pack(
        self,
        destination_col: str,
        destinations: np.ndarray,
        entries: Entries,
        uncut: bool = False,
    ) -> pa.RecordBatch:
        """Pack like `pack_by_destination`, with at most `ENTRIES_PER_ROW` entries per row unless `uncut` is set."""
        order, starts = _argsort_by_destination(destinations)
        starts = (
            starts
            if uncut
            else np.union1d(starts, np.arange(0, len(order), ENTRIES_PER_ROW))
        )
        offsets = np.append(starts, len(order))
        arrays = (
            np.asarray(entries[name], dtype).take(order)
            for name, dtype in self.types.items()
        )
        packed = [
            to_binary_array(values.view(np.uint8), offsets * values.itemsize)
            for values in arrays
        ]
        return pa.record_batch(
            [destinations[order[starts]].astype(np.int32), *packed],
            [destination_col, *self.types],
        )

    def unpack(self, packed: pa.RecordBatch | pa.Table) -> Entries:
        return {
            name: flatten_bytes(packed[name])[0].view(dtype)
            for name, dtype in self.types.items()
        }


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group rows already sorted by the integer `key_cols`, yielding each key with an iterator over its batches."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(
                np.any(
                    [run_start_mask(batch[name].to_numpy()) for name in key_cols],
                    axis=0,
                )
            )
            yield from (
                batch[start:stop]
                for start, stop in pairwise([*starts.tolist(), len(batch)])
            )

    return groupby(
        iter_runs(), lambda run: tuple(run[name][0].as_py() for name in key_cols)
    )


def _argsort_by_destination(destinations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort entries by destination, and each destination's start offset in that order."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    return order, np.flatnonzero(run_start_mask(destinations[order]))
