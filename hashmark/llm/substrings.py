"""Substring deduplication using difference-cover anchors.

A *difference cover* is a set of residues modulo a period such that any two positions can be shifted into the set by
the same offset, smaller than the period. *Anchors* are short word n-grams that start only at those positions. Two equal
windows therefore always share an anchor at the same offset, although fewer than a third of all positions are hashed.

1. Each block of documents sends its distinct anchors to the shards, which return those shared with another block.
2. The block extends every repeated anchor in both directions into the windows that contain it. It sends the first
   occurrence of each window to the shards, which return those that occur earlier in another block.
3. The block removes the words of every window that is not a first occurrence.

Matching pairs are never materialized. Each block deduplicates its keys before sending them, so a passage in a third of
all documents costs its shard only one entry per block. The texts are shuffled once, and all three steps reuse that shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hashmark.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    range_mask,
    to_list_array,
    run_start_mask,
)
from hashmark.llm.documents import select_documents, quoted
from hashmark.llm.shards import (
    sort_and_deduplicate,
    pack_by_destination,
    get_corpus_shard_count,
    unpack,
    with_block,
)
from hashmark.llm.words import Words, window_hashes

# Shorter anchors repeat by chance in ordinary prose; longer periods give diminishing returns.
MIN_ANCHOR_WORDS = 8
MAX_PERIOD = 31

_ANCHORS_SCHEMA = "shard int, key array<int>, block array<int>, word array<int>"
_WINDOWS_SCHEMA = (
    "shard int, key array<long>, block array<int>, word array<int>, doc_id array<long>"
)
_MATCHES_SCHEMA = "block int, word array<int>"
_RESULTS_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose differences cover every residue modulo `period`."""
    candidates = (
        (0, *others)
        for size in range(period)
        for others in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeats(
    docs: DataFrame,
    window: int = 20,
    carry: Sequence[str] = (),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by position. Windows are matched against the original input, not the text
    left after removal. Returns one row per document: `doc_id`, the remaining `text` with its original whitespace,
    `n_words`, `n_removed`, the `removed` word ranges [start, stop), and the passthrough columns listed in `carry`.

    Windows are compared by a 64-bit hash within a shard chosen by an independent hash. Shard size doesn't grow with the
    corpus, so the false match rate stays below one in 10^13 windows at any scale.

    Null texts become empty, and texts shorter than the window are unchanged. Rows are deduplicated by id, keeping the
    lexicographically greatest text. Rows without an id and columns not listed in `carry` are dropped.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    carry_aliases = {f"carried_{i}": name for i, name in enumerate(carry)}
    texts = select_documents(
        docs, *[quoted(name).alias(alias) for alias, name in carry_aliases.items()]
    )
    period = max(1, min(MAX_PERIOD, window - MIN_ANCHOR_WORDS + 1))
    search = _RepeatSearch(
        window,
        period,
        difference_cover(period),
        get_corpus_shard_count(texts, block_bytes),
    )

    def group_by_block() -> GroupedData:
        return (
            with_block(texts, search.shards)
            .toDF(*texts.columns, "block")
            .groupBy("block")
        )

    anchors = group_by_block().applyInArrow(
        lambda block: search.send_anchors(block), _ANCHORS_SCHEMA
    )
    shared = (
        anchors.groupBy("shard")
        .applyInArrow(_find_shared_anchors, _MATCHES_SCHEMA)
        .groupBy("block")
    )
    windows = (
        group_by_block()
        .cogroup(shared)
        .applyInArrow(
            lambda block, matches: search.send_windows(block, matches), _WINDOWS_SCHEMA
        )
    )
    duplicates = (
        windows.groupBy("shard")
        .applyInArrow(_find_duplicate_windows, _MATCHES_SCHEMA)
        .groupBy("block")
    )
    result_schema = StructType.fromDDL(_RESULTS_SCHEMA)
    schema = StructType([*texts.drop("text").schema, *result_schema])
    deduplicated = (
        group_by_block()
        .cogroup(duplicates)
        .applyInArrow(lambda block, matches: search.cut(block, matches), schema)
    )
    return deduplicated.select(
        "doc_id",
        *result_schema.names,
        *[col(alias).alias(name) for alias, name in carry_aliases.items()],
    )


class _Occurrences:
    """Start positions of fixed-length word n-grams in a block, split into first occurrences and duplicates."""

    def __init__(self, word_hashes: np.ndarray, starts: np.ndarray, length: int):
        self._word_hashes = word_hashes
        self._length = length
        keys = window_hashes(word_hashes, starts, length)
        _, first_indices, inverse, counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        is_first = first_indices[inverse] == np.arange(len(starts))
        self.first = starts[is_first]
        self.first_keys = keys[is_first].view(np.int64)
        self.later = starts[~is_first]
        self.repeated = starts[counts[inverse] > 1]

    def send_first(
        self, block: pa.Table, n_shards: int, key_type: type, **extra_cols: np.ndarray
    ) -> pa.Table:
        """Pack each first occurrence, with its block id and word index, for the shard that owns its key."""
        shard_ids = window_hashes(
            self._word_hashes, self.first, self._length, seed=1
        ) % np.uint64(n_shards)
        block_ids = np.full(len(self.first), block["block"][0].as_py(), np.int32)
        keys = self.first_keys.astype(key_type)
        word_indices = self.first.astype(np.int32)
        return pack_by_destination(
            "shard",
            shard_ids,
            key=keys,
            block=block_ids,
            word=word_indices,
            **extra_cols,
        )


@dataclass(frozen=True)
class _RepeatSearch:
    """The three deduplication steps that run on each block. Words are identified by their index in the block."""

    window: int
    period: int
    cover: tuple[int, ...]
    shards: int

    def send_anchors(self, block: pa.Table) -> pa.Table:
        """Emit the block's distinct anchors. 32-bit keys suffice, as a collision only adds candidate windows."""
        words = Words(sort_and_deduplicate(block)["text"])
        return self._anchors(words, words.hashes()).send_first(
            block, self.shards, np.int32
        )

    def send_windows(self, block: pa.Table, shared: pa.Table) -> pa.Table:
        block = sort_and_deduplicate(block)
        words = Words(block["text"])
        windows = self._extend(words, *unpack(shared, "word"))
        doc_ids = block["doc_id"].to_numpy()[words.text_numbers()[windows.first]]
        return windows.send_first(block, self.shards, np.int64, doc_id=doc_ids)

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        block = sort_and_deduplicate(block)
        words = Words(block["text"])
        local_duplicates = self._extend(words, shared=np.empty(0, int)).later
        starts = np.concatenate([local_duplicates, *unpack(duplicates, "word")])
        results = _remove_spans(
            words, range_mask(starts, starts + self.window, len(words))
        )
        passthrough_cols = {
            name: block[name]
            for name in block.column_names
            if name not in ("text", "block")
        }
        return pa.table(passthrough_cols | results)

    def _anchors(self, words: Words, word_hashes: np.ndarray) -> _Occurrences:
        length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), self.cover)[
            words.positions() % self.period
        ]
        return _Occurrences(
            word_hashes, np.flatnonzero(in_cover & words.starts_window(length)), length
        )

    def _extend(self, words: Words, shared: np.ndarray) -> _Occurrences:
        """Return the windows containing an anchor that is repeated in this block or shared with another block."""
        word_hashes = words.hashes()
        anchors = np.concatenate([self._anchors(words, word_hashes).repeated, shared])
        is_candidate = range_mask(
            np.maximum(anchors - self.period + 1, 0), anchors + 1, len(words)
        )
        return _Occurrences(
            word_hashes,
            np.flatnonzero(is_candidate & words.starts_window(self.window)),
            self.window,
        )


def _find_shared_anchors(shard: pa.Table) -> pa.Table:
    keys, block_ids, word_indices = unpack(shard, "key", "block", "word")
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_shared = counts[inverse] > 1
    return pack_by_destination(
        "block", block_ids[is_shared], word=word_indices[is_shared]
    )


def _find_duplicate_windows(shard: pa.Table) -> pa.Table:
    keys, block_ids, word_indices, doc_ids = unpack(
        shard, "key", "block", "word", "doc_id"
    )
    order = np.lexsort((doc_ids, keys))
    duplicates = order[~run_start_mask(keys[order])]
    return pack_by_destination(
        "block", block_ids[duplicates], word=word_indices[duplicates]
    )


def _remove_spans(
    words: Words, is_removed: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Remove each span of flagged words, and its trailing whitespace, from the texts."""
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_span[words.bounds] = False
    starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    stops = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    text_indices = words.text_numbers()[starts]
    span_offsets = np.searchsorted(starts, words.bounds)

    byte_starts = words.starts[starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[stops],
        words.byte_bounds[text_indices + 1],
    )
    remaining_bytes = words.data[~range_mask(byte_starts, byte_stops, len(words.data))]
    remaining_offsets = (
        words.byte_bounds - lengths_to_offsets(byte_stops - byte_starts)[span_offsets]
    )
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[text_indices], stops - words.bounds[text_indices]],
        ["start", "stop"],
    )
    return {
        "text": to_binary_array(remaining_bytes, remaining_offsets).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
        "removed": to_list_array(spans, span_offsets),
    }
