"""Score texts with an n-gram model stored as a sharded Spark table, which need not fit in a single process.

An interpolated model can be expressed with one weight per n-gram: the log ratio of its last word's probability to the
backed-off probability, plus its log backoff weight as a context. The log probability of a text is then the sum of the
weights of its n-grams of all orders, and unseen n-grams contribute zero. Scoring is therefore one join and one
aggregation, and no lookup result has to be mapped back to a position in the text.

A model is a table whose rows each pack many n-grams, with the `key`, `frequency` and one or more weights of each. A
packed row's `part` is the lowest byte of its keys.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint

from hashmark.llm.checkpoints import freeing_shuffles
from hashmark.llm.shards import (
    Entries,
    EntryCodec,
    coalesce_batches,
    group_sorted_batches,
    assign_shards,
    get_shard_count,
)
from hashmark.llm.summaries import BANDS_PER_OCTAVE, BloomFilter, select_top_bands
from hashmark.llm.words import Words, iter_chunks
from hashmark.operators.relational import union_all
from hashmark.sources.folders import materialize

# Weights are integer multiples of 1 / WEIGHT_SCALE, so their sums don't depend on summation order.
WEIGHT_SCALE = 1 << 20
# 32 bits hold up to 2,048 nats, more than the logarithms of two doubles can sum to.
_WEIGHT_TYPE = np.int32

MAX_HOT_NGRAMS = 1 << 18
# Each word produces one key per n-gram order, so chunks are smaller than usual.
CHUNK_BYTES = 1 << 19
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(3 * CHUNK_BYTES)}
# Number of chunks whose partial sums are emitted together.
CHUNKS_PER_BATCH = 16
# These affect performance only. At this slice size, the Bloom filter still rejects most n-grams not in the model.
KEYS_PER_SLICE = BloomFilter.MAX_BITS // 12
FILTER_BITS_PER_KEY = 8
KEYS_PER_SHARD = 1 << 19
TEXTS_PER_BLOCK = 1 << 15
SHARDS_PER_TASK = 8

# Content types of packed rows, in the order a shard reads them: model weights, text n-grams and precomputed sums.
_MODEL, _NGRAMS, _SUMS = range(3)
_LENGTH_COLUMNS = ["n_words", "n_texts"]

# Takes a chunk of rows and its words, and returns the key and row index of every n-gram.
NgramExtractor = Callable[[pa.RecordBatch, Words], tuple[np.ndarray, np.ndarray]]


def quantize_weight(log_weight: Column) -> Column:
    return rint(log_weight * WEIGHT_SCALE).cast("long")


def get_task_count(spark: SparkSession, shards: int) -> int:
    """Return the number of map tasks for a shuffle into the given number of shards.

    Each task opens one file per reducer or sends a full bitmap, so the count is kept low without leaving cores idle.
    """
    return max(
        min(shards, spark.sparkContext.defaultParallelism), shards // SHARDS_PER_TASK
    )


def build_model_table(
    df: DataFrame,
    weight_cols: Sequence[str],
    extract_ngrams: Callable[
        [Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]
    ] = iter,
) -> DataFrame:
    """Pack n-grams into a model table. `extract_ngrams` runs per partition; by default, each row is an n-gram."""
    codec = _weights_codec(weight_cols, frequency=np.float32)

    def pack_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            codec.pack("part", ngrams["key"].astype(np.uint8), ngrams)
            for ngrams in coalesce_batches(extract_ngrams(batches))
        )

    return df.mapInArrow(pack_ngrams, codec.schema("part"))


def mean_losses(
    texts: DataFrame,
    extract_ngrams: NgramExtractor,
    model: DataFrame,
    weight_cols: Sequence[str],
    hot_ngrams: int = MAX_HOT_NGRAMS,
    max_slices: int = 1,
    is_text: Column | bool = True,
) -> DataFrame:
    """Return `n_words` and, for each weight column, the loss in nats per predicted token for each `doc_id`.

    The predicted tokens are the words and the end of the text. `model` is the materialized `build_model_table` output.
    Up to `hot_ngrams` of the most frequent n-grams, which would skew the join, are broadcast and summed map-side.
    A Bloom filter also drops n-grams that are definitely not in the model. The rest are joined with the model by key.

    A large model is split by key into up to `max_slices` slices, which are joined sequentially. This reduces the join's
    peak disk usage at the cost of reading the texts once per slice. A row where `is_text` is false only adds n-grams
    to its document.
    """
    spark, (n_keys, hot_table) = texts.sparkSession, _get_size_and_hot_ngrams(
        model, weight_cols, hot_ngrams
    )
    hot_lookup = spark.sparkContext.broadcast(
        _WeightLookup(*(hot_table[name].to_numpy() for name in ["key", *weight_cols]))
    )
    slices = min(max_slices, n_keys // KEYS_PER_SLICE + 1)
    shards = get_shard_count(spark, n_keys, slices * KEYS_PER_SHARD)
    blocks = get_shard_count(spark, texts.count(), TEXTS_PER_BLOCK)
    texts = texts.withColumn("n_texts", lit(is_text).cast("long"))
    model = model.select("part", "key", *weight_cols)
    sums = []
    for i in range(slices):
        model_slice = model.where(col("part") % slices == i).coalesce(
            get_task_count(spark, shards)
        )
        bloom_filter = BloomFilter(
            model_slice, "key", n_keys // slices, FILTER_BITS_PER_KEY
        )
        sums.append(
            _sum_slice_weights(
                texts,
                _restrict_to_slice(extract_ngrams, i, slices),
                model_slice,
                bloom_filter,
                hot_lookup,
                shards,
                blocks,
            )
        )
        bloom_filter.release()
    hot_lookup.destroy()
    n_tokens = F.max("n_words") + F.max("n_texts")
    losses = [
        (-F.sum(name) / WEIGHT_SCALE / n_tokens).alias(name) for name in weight_cols
    ]
    return (
        union_all(sums)
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), *losses)
    )


def _weights_codec(weight_cols: Sequence[str], **extra_fields: type) -> EntryCodec:
    return EntryCodec(
        key=np.int64, **dict.fromkeys(weight_cols, _WEIGHT_TYPE), **extra_fields
    )


def _get_size_and_hot_ngrams(
    model: DataFrame, weight_cols: Sequence[str], limit: int
) -> tuple[int, pa.Table]:
    """Return the n-gram count, and the keys and weights in the top frequency bands that fit within `limit`."""

    def compute_bands(batch: pa.RecordBatch) -> np.ndarray:
        frequency = EntryCodec(frequency=np.float32).unpack(batch)["frequency"]
        return np.floor(BANDS_PER_OCTAVE * np.log2(frequency)).astype(np.int32)

    def count_by_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(np.unique(compute_bands(batch), return_counts=True)),
                ["band", "size"],
            )

    def select_hot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams = _weights_codec(weight_cols).unpack(batch)
            yield pa.record_batch(
                _filter_arrays(compute_bands(batch) >= min_band, *ngrams.values()),
                list(ngrams),
            )

    with freeing_shuffles(model.sparkSession):
        sizes = (
            model.select("frequency")
            .mapInArrow(count_by_band, "band int, size long")
            .groupBy("band")
            .sum("size")
            .collect()
        )
        min_band = min(select_top_bands(sizes, limit), default=np.inf)
        hot_table = model.mapInArrow(
            select_hot,
            ", ".join(["key long", *(f"{name} int" for name in weight_cols)]),
        ).toArrow()
    return sum(size for _, size in sizes), hot_table


class _WeightLookup:
    """In-memory weight lookup for the part of a model held by one task."""

    def __init__(self, keys: np.ndarray, *weights: np.ndarray):
        self._keys = pd.Index(keys)
        self._weights = [
            np.append(values, 0).astype(_WEIGHT_TYPE) for values in weights
        ]

    def add_up(
        self, keys: np.ndarray, rows: np.ndarray, row_count: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the per-row sums of each weight, and a mask of the keys that were not found."""
        indices = self._keys.get_indexer(keys)
        return [
            np.bincount(rows, values[indices], row_count).astype(np.int64)
            for values in self._weights
        ], indices < 0


def _restrict_to_slice(
    extract_ngrams: NgramExtractor, number: int, slices: int
) -> NgramExtractor:
    def extract_slice_ngrams(
        chunk: pa.RecordBatch, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, rows = extract_ngrams(chunk, words)
        parts = keys.astype(np.uint8).astype(np.uint16)
        return tuple(
            _filter_arrays(parts - parts // slices * slices == number, keys, rows)
        )

    return extract_slice_ngrams if slices > 1 else extract_ngrams


def _sum_slice_weights(
    texts: DataFrame,
    extract_ngrams: NgramExtractor,
    model: DataFrame,
    bloom_filter: BloomFilter,
    hot_lookup: Broadcast,
    shards: int,
    blocks: int,
) -> DataFrame:
    """Return the weight sums over one model slice for each `doc_id`, with its full `n_words` and `n_texts`."""
    weight_cols = model.columns[2:]
    sum_cols = ["doc_id", *_LENGTH_COLUMNS, *weight_cols]
    fields = ["key", *sum_cols]
    sums_codec = EntryCodec(**dict.fromkeys(sum_cols, np.int64))
    codecs = {
        _MODEL: _weights_codec(weight_cols),
        _NGRAMS: EntryCodec(doc_id=np.int64, key=np.int64),
        _SUMS: sums_codec,
    }

    def pack_entries(
        content_type: int, shard_key: str, entries: Entries
    ) -> pa.RecordBatch:
        packed = codecs[content_type].pack(
            "shard", assign_shards(entries[shard_key], shards), entries, uncut=True
        )
        nulls = pa.nulls(len(packed), pa.binary())
        arrays = {name: packed[name] if name in entries else nulls for name in fields}
        return pa.record_batch(
            {
                "shard": packed["shard"],
                **arrays,
                "content": np.full(len(packed), content_type),
            }
        )

    def shard_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_batches(
            pa.record_batch(_weights_codec(weight_cols).unpack(batch))
            for batch in batches
        ):
            yield pack_entries(_MODEL, "key", entries)

    def shard_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the weight sums of each text's hot n-grams, and the remaining n-grams to join."""
        hot_sums = []

        def look_up_hot_ngrams(chunk: pa.RecordBatch) -> pa.RecordBatch:
            words = Words(chunk["text"])
            doc_ids = chunk["doc_id"].to_numpy()
            n_texts = chunk["n_texts"].to_numpy()
            keys, rows = extract_ngrams(chunk, words)
            keys, rows = _filter_arrays(bloom_filter.passes(keys), keys, rows)
            sums, missing = hot_lookup.value.add_up(keys, rows, len(chunk))
            # Copy the columns, since a view would keep the text of the whole batch in memory.
            hot_sums.append(
                pa.record_batch(
                    [*np.array([doc_ids, words.counts, n_texts, *sums])], sum_cols
                )
            )
            keys, rows = _filter_arrays(missing, keys, rows)
            return pa.record_batch([doc_ids[rows], keys], ["doc_id", "key"])

        chunks = iter_chunks(batches, CHUNK_BYTES)
        for first in chunks:
            for entries in coalesce_batches(
                map(
                    look_up_hot_ngrams,
                    chain([first], islice(chunks, CHUNKS_PER_BATCH - 1)),
                )
            ):
                yield pack_entries(_NGRAMS, "key", entries)
            for entries in coalesce_batches(hot_sums):
                yield pack_entries(_SUMS, "doc_id", entries)
            hot_sums.clear()
            pa.default_memory_pool().release_unused()

    def join_with_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash join against one model shard at a time. N-grams are streamed, so skewed keys are never buffered."""
        loaded_shard, shard_lookup = None, None
        for (shard, content_type), runs in group_sorted_batches(
            batches, "shard", "content"
        ):
            unpack = codecs[content_type].unpack
            if content_type == _MODEL:
                loaded_shard = shard
                shard_lookup = _WeightLookup(
                    *unpack(pa.Table.from_batches(runs)).values()
                )
            elif content_type == _SUMS:
                yield from (pa.record_batch(unpack(run)) for run in runs)
            elif shard == loaded_shard:
                for doc_ids, keys in (unpack(run).values() for run in runs):
                    rows, doc_ids = pd.factorize(doc_ids)
                    sums, _ = shard_lookup.add_up(keys, rows, len(doc_ids))
                    doc_ids, *sums = _filter_arrays(
                        np.any(sums, axis=0), doc_ids, *sums
                    )
                    yield pa.record_batch(
                        [
                            doc_ids,
                            *[np.zeros_like(doc_ids)] * len(_LENGTH_COLUMNS),
                            *sums,
                        ],
                        sum_cols,
                    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial sums per document, packed because with many shards there is nearly one per n-gram."""
        for entries in map(
            _sum_by_document, coalesce_batches(join_with_model(batches))
        ):
            yield sums_codec.pack(
                "block", assign_shards(entries["doc_id"], blocks), entries, uncut=True
            )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge all shards' partial sums into one row per document, holding one block's totals in memory at a time."""
        for _, runs in group_sorted_batches(batches, "block"):
            totals = dict.fromkeys(sum_cols, np.empty(0, np.int64))
            for entries in coalesce_batches(
                pa.record_batch(sums_codec.unpack(run)) for run in runs
            ):
                totals = _sum_by_document(
                    {
                        name: np.concatenate([totals[name], entries[name]])
                        for name in sum_cols
                    }
                )
            yield pa.record_batch(totals)

    schema = ", ".join(
        ["shard int", *(f"{name} binary" for name in fields), "content long"]
    )
    sharded = model.mapInArrow(shard_model, schema).union(
        texts.mapInArrow(shard_texts, schema)
    )
    shuffled = sharded.repartition("shard").sortWithinPartitions("shard", "content")
    partial_sums = shuffled.mapInArrow(
        compute_partial_sums, sums_codec.schema("block")
    ).repartition("block")
    sums = partial_sums.sortWithinPartitions("block").mapInArrow(
        merge_sums, ", ".join(f"{name} long" for name in sum_cols)
    )
    with freeing_shuffles(texts.sparkSession, SMALL_BATCH_CONF):
        return materialize(sums, "sums")


def _filter_arrays(wanted: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(wanted)
    return [values[indices] for values in arrays]


def _sum_by_document(entries: Entries) -> Entries:
    """Sum the entries by `doc_id`."""
    rows, doc_ids = pd.factorize(entries["doc_id"])
    sums = {
        name: np.bincount(rows, values).astype(np.int64)
        for name, values in entries.items()
        if name != "doc_id"
    }
    return {"doc_id": doc_ids} | sums
