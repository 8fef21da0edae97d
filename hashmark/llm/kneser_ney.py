"""Estimate an interpolated modified Kneser-Ney model per language and store the weights in a single table.

An n-gram's key is a 64-bit hash of its language and words. Texts are padded with start tokens and terminated with an
end token, and all out-of-vocabulary words share one extra vocabulary entry. During counting, an n-gram is represented
by its last `word` and its context keys: `context_0` is the language, `context_1` adds the previous word, and so on.

The n-grams of each length are shuffled twice: by context to aggregate counts, and by suffix to join with the
lower-order probability they back off to. They are shuffled and stored in packed rows of many entries, because the
overhead of one row per n-gram would exceed the cost of the computation.

The n-grams of a text are many times its size, so they are partitioned into *slices* by their second-to-last word. For
bigrams and above, a slice contains all n-grams of a context and the n-grams they back off to. Only one slice is
therefore shuffled at a time, and its counts are deleted from disk as soon as its weights are computed. A context's
`home` is the slice that computes its weight as an n-gram and adds its log backoff to that weight. A unigram's `readers`
is a bitmask of the slices that back off to it. Most words are rare, so they are sent to only one slice.
"""

import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, when

from hashmark.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_row_indices,
    run_start_mask,
)
from hashmark.llm.checkpoints import Interim, CheckpointWriter, freeing_shuffles
from hashmark.llm.ngrams import (
    MAX_HOT_NGRAMS,
    WEIGHT_SCALE,
    build_model_table,
    get_task_count,
)
from hashmark.llm.shards import (
    ENTRIES_PER_ROW,
    ROW_BYTES,
    Entries,
    EntryCodec,
    coalesce_batches,
    group_sorted_batches,
    assign_shards,
    get_shard_count,
)
from hashmark.llm.summaries import collect_most_frequent
from hashmark.llm.words import Words, iter_chunks
from hashmark.operators.relational import union_all

# These settings do not affect results. Each slice rescans the tokens, so the slice count is capped.
TEXT_BYTES_PER_SLICE = 12 << 20
MAX_SLICES = 10
TEXT_BYTES_PER_SHARD = 2 << 20

# The start and end tokens share a key space with word hashes, so they use equally random-looking bits.
_START_MARK = 0x243F6A8885A308D3
_END_MARK = 0x13198A2E03707344
# A full-period xorshift, so a word hashes differently at each position.
_LEFT_SHIFT, _RIGHT_SHIFT = 7, 9

_SLICE_MASK_TYPE = np.min_scalar_type(1 << (MAX_SLICES - 1))
# The raw count (used only for ranking) and the continuation count. At the highest order, both are the raw count.
_COUNT_TYPES = {"count": np.float32, "adjusted": np.int64}
# Per context: the number of n-grams with an adjusted count of 1, 2 and 3+, and the sums of adjusted and raw counts.
_FOLLOWER_STATS = ["once", "twice", "more", "total", "count"]

# Summing a key's terms gives its weight and its last word's probability. Zero-frequency terms are only for lookups.
_TERMS_CODEC = EntryCodec(
    key=np.int64, weight=np.float64, frequency=np.float32, chance=np.float64
)
# An n-gram before the join with its suffix. `odds` is its discounted probability divided by its context's backoff.
_ODDS_CODEC = EntryCodec(
    key=np.int64,
    suffix=np.int64,
    frequency=np.float32,
    odds=np.float64,
    backoff=np.float64,
)

Batches = Iterator[pa.RecordBatch]
EntryExtractor = Callable[[Batches], Iterator[Entries]]


def estimate_weights(
    texts: DataFrame, order: int, write: CheckpointWriter
) -> DataFrame:
    """Estimate the `weight` of every n-gram in `texts` (`language_key`, `text`), in `build_model_table` format."""

    def write_model_table(rows: DataFrame, entries_of: EntryExtractor) -> DataFrame:
        def quantize_weights(batches: Batches) -> Batches:
            for terms in entries_of(batches):
                ngrams = pa.record_batch(
                    terms | {"weight": np.rint(terms["weight"] * WEIGHT_SCALE)}
                )
                yield ngrams.drop_columns("chance")

        return write(
            build_model_table(rows, ["weight"], quantize_weights), "kneser-ney"
        )

    with Interim() as interim:
        counts, shards, skewed_contexts = _count_ngrams_by_length(texts, order, interim)
        slices = len(counts[order])
        num_tasks = get_task_count(texts.sparkSession, shards)
        all_counts = {
            length: union_all(slice_counts).coalesce(num_tasks)
            for length, slice_counts in counts.items()
        }
        broadcast = texts.sparkSession.sparkContext.broadcast
        smoothing = {
            length: broadcast(_Smoothing.of(ngrams, length, skewed_contexts))
            for length, ngrams in all_counts.items()
        }

        def compute_base_terms(length: int) -> DataFrame:
            return all_counts[length].mapInArrow(
                partial(_route_base_terms, smoothing[length], slices),
                _TERMS_CODEC.schema("home"),
            )

        base_terms = interim.written(
            union_all([compute_base_terms(length) for length in all_counts]), "terms"
        )
        if order == 1:
            return write_model_table(base_terms, partial(map, _TERMS_CODEC.unpack))

        route_unigrams = partial(
            _route_unigram_probabilities, smoothing[1], slices, shards
        )
        unigram_probs = all_counts[1].mapInArrow(
            route_unigrams, f"{_TERMS_CODEC.schema('shard')}, reader long"
        )
        unigrams = interim.written(unigram_probs, "chances")
        weights = []
        interim.release(counts[1][0])
        for slice_id in range(slices):
            lower_terms = unigrams.where(col("reader") == slice_id).drop("reader")
            for length in range(2, order + 1):
                ngrams = _route_to_shards(
                    counts[length][slice_id],
                    partial(_compute_odds, smoothing[length]),
                    _ODDS_CODEC,
                    "suffix",
                    shards,
                )
                if length < order:
                    lower_terms = _route_to_shards(
                        _repartition_by_shard(lower_terms, ngrams),
                        _compute_weights,
                        _TERMS_CODEC,
                        "key",
                        shards,
                    )
                else:
                    slice_terms = base_terms.where(col("home") == slice_id).coalesce(
                        num_tasks
                    )
                    slice_terms = _route_to_shards(
                        slice_terms,
                        partial(map, _TERMS_CODEC.unpack),
                        _TERMS_CODEC,
                        "key",
                        shards,
                    )
                    weights.append(
                        write_model_table(
                            _repartition_by_shard(
                                lower_terms.union(slice_terms), ngrams
                            ),
                            _compute_weights,
                        )
                    )
            for length in range(2, order + 1):
                interim.release(counts[length][slice_id])
        return union_all(weights)


def all_ngrams(
    chunk: pa.RecordBatch, words: Words, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys whose weights sum to the log probability of the texts, and the row index of each key."""
    tokens, offsets = _tokens(words)
    row_indices = offsets_to_row_indices(offsets)
    is_predicted = np.ones(len(tokens), bool)
    is_predicted[offsets[:-1]] = False
    prev_positions = np.arange(len(row_indices)) - is_predicted
    keys = [chunk["language_key"].to_numpy()[row_indices]]
    for _ in range(order):
        keys.append(_extend_context_keys(keys[-1][prev_positions], tokens))
    return np.concatenate([keys[0][is_predicted], *keys[1:]]), np.concatenate(
        [row_indices[is_predicted], *[row_indices] * order]
    )


@dataclass(frozen=True)
class _Smoothing:
    """Smoothing parameters for one n-gram `length`: per-language `discounts` and skewed-context stats (`crowded`)."""

    length: int
    discounts: pd.DataFrame
    crowded: pd.DataFrame

    @classmethod
    def of(cls, counts: DataFrame, length: int, crowded: Broadcast) -> "_Smoothing":
        context_col = _context_columns(length)[-1]
        codec = EntryCodec(
            **dict.fromkeys(["word", "context_0", context_col], np.int64),
            **_COUNT_TYPES,
        )

        def summarize(batches: Batches) -> Batches:
            """For each batch, yield a counts-of-counts row per language and a stats row per skewed context."""
            for ngrams in map(codec.unpack, batches):
                codes, languages = pd.factorize(ngrams["context_0"])
                counts_of_counts = {
                    f"seen_{k}": np.bincount(codes, ngrams["adjusted"] == k)
                    for k in (1, 2, 3, 4)
                }
                partial_stats, _ = _compute_follower_stats(
                    _filter_entries(
                        ngrams, crowded.value.get_indexer(ngrams[context_col]) >= 0
                    ),
                    length,
                )
                for rows in ({"key": languages, **counts_of_counts}, partial_stats):
                    null_columns = {
                        name: pa.nulls(len(rows["key"]), dtype)
                        for name, dtype in column_types.items()
                    }
                    yield pa.record_batch(
                        null_columns | rows, schema=pa.schema(column_types)
                    )

        def count_of_counts(k: int) -> Column:
            return F.sum(f"seen_{k}")

        def estimate_discount(k: int) -> Column:
            """Return the Chen-Goodman discount for count `k`, or `k / 2` if sparse data puts it out of range."""
            base_discount = try_divide(
                count_of_counts(1), count_of_counts(1) + 2 * count_of_counts(2)
            )
            estimate = k - (k + 1) * base_discount * try_divide(
                count_of_counts(k + 1), count_of_counts(k)
            )
            return (
                when((estimate > 0) & (estimate < k), estimate)
                .otherwise(k / 2)
                .alias(f"discount_{k}")
            )

        sum_cols = [*_FOLLOWER_STATS, *(f"seen_{k}" for k in (1, 2, 3, 4))]
        column_types = {"key": pa.int64(), "first_word": pa.int64()} | dict.fromkeys(
            sum_cols, pa.float64()
        )
        schema = ", ".join(
            ["key long", "first_word long", *(f"{name} double" for name in sum_cols)]
        )
        with Interim() as interim, freeing_shuffles(counts.sparkSession):
            summary = interim.written(
                counts.select(*codec.types).mapInArrow(summarize, schema), "summary"
            )
            discounts = (
                summary.where("first_word IS NULL")
                .groupBy("key")
                .agg(*map(estimate_discount, (1, 2, 3)))
            )
            by_context = summary.where("first_word IS NOT NULL").groupBy("key")
            contexts = by_context.agg(
                F.min("first_word").alias("first_word"),
                *(F.sum(n).alias(n) for n in _FOLLOWER_STATS),
            )
            return cls(
                length,
                *(
                    df.toArrow().to_pandas().set_index("key")
                    for df in (discounts, contexts)
                ),
            )

    def backoffs(self, ngrams: Entries) -> Entries:
        """Return each context's `key`, `frequency` and `home`, with its log backoff as `weight`."""
        contexts, _ = self._with_backoff(ngrams)
        terms = {
            "key": contexts["key"],
            "weight": np.log(contexts["backoff"]),
            "home": contexts["home"],
        }
        return _filter_entries(
            terms | {"frequency": contexts["count"] / self.length}, contexts["first"]
        )

    def odds(self, ngrams: Entries) -> Entries:
        """Convert n-gram counts to `_ODDS_CODEC` entries. Unigrams have no suffix."""
        (contexts, group_ids), adjusted = self._with_backoff(ngrams), ngrams["adjusted"]
        discount = self.discounts.to_numpy()[
            contexts["language"][group_ids], np.minimum(adjusted, 3) - 1
        ]
        discounted_prob = (adjusted - discount) / contexts["total"][group_ids]
        backoff = contexts["backoff"][group_ids]
        keys = zip(("key", "suffix"), reversed(_context_columns(self.length)))
        keys = {
            name: _extend_context_keys(ngrams[context_col], ngrams["word"])
            for name, context_col in keys
        }
        # `frequency` estimates how often an n-gram is looked up. At equal counts, shorter ones recur more in new text.
        return keys | {
            "frequency": ngrams["count"] / self.length,
            "odds": discounted_prob / backoff,
            "backoff": backoff,
        }

    def _with_backoff(self, ngrams: Entries) -> tuple[Entries, np.ndarray]:
        """Extend `_compute_follower_stats` with global totals and backoffs. Only one part of a skewed context is `first`."""
        contexts, group_ids = _compute_follower_stats(ngrams, self.length)
        stats_indices = self.crowded.index.get_indexer(contexts["key"])
        is_first = np.ones(len(contexts["key"]), bool)
        skewed_indices = np.flatnonzero(stats_indices >= 0)
        starts = np.flatnonzero(run_start_mask(group_ids))
        is_first[skewed_indices] = (
            contexts["first_word"][skewed_indices]
            == self.crowded["first_word"].to_numpy()[stats_indices[skewed_indices]]
        )
        for name in _FOLLOWER_STATS:
            contexts[name][skewed_indices] = self.crowded[name].to_numpy()[
                stats_indices[skewed_indices]
            ]

        language_indices = self.discounts.index.get_indexer(ngrams["context_0"][starts])
        discount_1, discount_2, discount_3 = (
            column[language_indices] for column in self.discounts.to_numpy().T
        )
        n1, n2, n3_plus, total, _ = (contexts[name] for name in _FOLLOWER_STATS)
        # The empty context backs off to a uniform distribution over its vocabulary plus the unknown word.
        normalizer = n1 + n2 + n3_plus + 1 if self.length == 1 else 1
        backoff = (
            (n1 * discount_1 + n2 * discount_2 + n3_plus * discount_3)
            / total
            / normalizer
        )
        extra_columns = {
            "backoff": backoff,
            "language": language_indices,
            "first": is_first,
            "home": ngrams["home"][starts],
        }
        return contexts | extra_columns, group_ids


def _compute_follower_stats(ngrams: Entries, length: int) -> tuple[Entries, np.ndarray]:
    """Return `key`, `first_word` and `_FOLLOWER_STATS` for each run of equal contexts, and each n-gram's run index."""
    keys = ngrams[_context_columns(length)[-1]]
    adjusted = ngrams["adjusted"]
    is_run_start = run_start_mask(keys)
    starts = np.flatnonzero(is_run_start)
    group_ids = np.cumsum(is_run_start) - 1
    stat_inputs = adjusted == 1, adjusted == 2, adjusted > 2, adjusted, ngrams["count"]
    sums = {
        name: np.bincount(group_ids, values)
        for name, values in zip(_FOLLOWER_STATS, stat_inputs)
    }
    return {
        "key": keys[starts],
        "first_word": np.minimum.reduceat(ngrams["word"], starts),
        **sums,
    }, group_ids


def _compute_odds(smoothing: Broadcast, batches: Batches) -> Iterator[Entries]:
    return map(
        smoothing.value.odds, map(_ngram_codec(smoothing.value.length).unpack, batches)
    )


def _interpolate(ngrams: Entries, suffix_prob: np.ndarray | float = 1.0) -> Entries:
    """Return each n-gram's interpolated probability (`chance`) and its log gain over backoff alone (`weight`)."""
    weight = np.log1p(ngrams["odds"] / suffix_prob)
    prob = ngrams["backoff"] * (ngrams["odds"] + suffix_prob)
    return {
        "key": ngrams["key"],
        "weight": weight,
        "frequency": ngrams["frequency"],
        "chance": prob,
    }


def _route_unigram_probabilities(
    smoothing: Broadcast, slices: int, shards: int, batches: Batches
) -> Batches:
    """Pack the unigram probabilities each slice needs by shard. Unigram weights go only to their home slices."""
    for unigrams in map(_ngram_codec(1).unpack, batches):
        terms = _interpolate(smoothing.value.odds(unigrams))
        terms |= dict.fromkeys(["weight", "frequency"], np.zeros(len(terms["key"])))
        for slice_id in range(slices):
            slice_terms = _filter_entries(terms, unigrams["readers"] >> slice_id & 1)
            packed = _TERMS_CODEC.pack(
                "shard", assign_shards(slice_terms["key"], shards), slice_terms
            )
            yield packed.append_column(
                "reader", pa.array(np.full(len(packed), slice_id))
            )


def _route_base_terms(smoothing: Broadcast, slices: int, batches: Batches) -> Batches:
    """Route backoff and unigram terms, which need no suffix, to their home slices (by key if under two words)."""
    length = smoothing.value.length
    for ngrams in map(_ngram_codec(length).unpack, batches):
        unigram_terms = (
            [_interpolate(smoothing.value.odds(ngrams))] if length == 1 else []
        )
        for terms in (smoothing.value.backoffs(ngrams), *unigram_terms):
            home_slices = terms["home"] if length > 2 else terms["key"] % slices
            yield _TERMS_CODEC.pack(
                "home", home_slices, terms | {"chance": np.zeros(len(home_slices))}
            )


def _route_to_shards(
    rows: DataFrame,
    entries_of: EntryExtractor,
    codec: EntryCodec,
    key_col: str,
    shards: int,
) -> DataFrame:
    """Extract the entries from `rows` and pack them by shard, using `key_col` as the shard key."""

    def pack_by_shard(batches: Batches) -> Batches:
        for entries in coalesce_batches(map(pa.record_batch, entries_of(batches))):
            yield codec.pack("shard", assign_shards(entries[key_col], shards), entries)

    return rows.mapInArrow(pack_by_shard, codec.schema("shard"))


def _repartition_by_shard(terms: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Co-locate the packed rows of each shard, sorting terms before n-grams."""
    combined = terms.unionByName(ngrams, allowMissingColumns=True).withColumn(
        "asks", isnotnull("suffix").cast("int")
    )
    return combined.repartition("shard").sortWithinPartitions("shard", "asks")


def _compute_weights(batches: Batches) -> Iterator[Entries]:
    """Sum one shard's terms at a time in memory and hash join its n-grams, streaming them to tolerate suffix skew."""
    for (_, is_probe_side), shard_batches in group_sorted_batches(
        batches, "shard", "asks"
    ):
        if not is_probe_side:
            terms = _TERMS_CODEC.unpack(pa.Table.from_batches(shard_batches))
            codes, keys = pd.Index(terms["key"]).factorize()
            frequency = np.zeros(len(keys), np.float32)
            np.maximum.at(frequency, codes, terms["frequency"])
            sums = {
                name: np.bincount(codes, terms[name]) for name in ("weight", "chance")
            }
            yield _filter_entries(
                {"key": keys.to_numpy(), "frequency": frequency, **sums}, frequency > 0
            )
        else:
            for ngrams in map(_ODDS_CODEC.unpack, shard_batches):
                yield _interpolate(
                    ngrams, sums["chance"][keys.get_indexer(ngrams["suffix"])]
                )


def _filter_entries(entries: Entries, wanted: np.ndarray) -> Entries:
    indices = np.flatnonzero(wanted)
    return {name: values[indices] for name, values in entries.items()}


def _context_columns(length: int) -> list[str]:
    return [f"context_{num_words}" for num_words in range(length)]


def _ngram_codec(length: int) -> EntryCodec:
    """Return the codec used to count n-grams of the given length."""
    return EntryCodec(
        **dict.fromkeys(["word", *_context_columns(length)], np.int64),
        home=np.uint8,
        readers=_SLICE_MASK_TYPE,
        **_COUNT_TYPES,
    )


def _extend_context_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by appending a word to each context."""
    mixed = (contexts ^ (contexts << _LEFT_SHIFT)).view(np.uint64)
    return (mixed ^ (mixed >> _RIGHT_SHIFT)).view(np.int64) ^ words


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes wrapped in start and end tokens, and the offsets of the texts."""
    offsets = lengths_to_offsets(words.counts + 2)
    tokens = np.full(offsets[-1], _END_MARK, np.int64)
    tokens[offsets[:-1]] = _START_MARK
    tokens[np.arange(len(words)) + 2 * words.text_numbers() + 1] = (
        words.fingerprints().view(np.int64)
    )
    return tokens, offsets


def _tokenize(batches: Batches) -> Batches:
    # Workers run GC after each of the many short tasks that follow. Freezing avoids rescanning loaded modules.
    if not gc.get_freeze_count():
        gc.freeze()
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        (tokens, offsets), sizes = (
            _tokens(words),
            np.diff(words.byte_bounds) + ROW_BYTES,
        )
        packed = to_binary_array(tokens.view(np.uint8), offsets * tokens.itemsize)
        yield pa.record_batch(
            {
                "language_key": chunk["language_key"],
                "tokens": packed,
                "text_bytes": sizes,
            }
        )


def _extract_ngrams(
    batches: Batches, length: int, number: int = 0, slices: int = 1
) -> Iterator[Entries]:
    """Extract every n-gram occurrence of the given length that belongs to slice `number` of `slices`."""

    def extract_from_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        data, byte_offsets = flatten_bytes(chunk["tokens"])
        tokens = data.view(np.int64)
        offsets = byte_offsets // tokens.itemsize
        slice_ids = tokens - tokens // slices * slices
        in_slice = slice_ids == number
        in_slice[offsets[1:] - 1] = False
        positions = np.flatnonzero(in_slice) + 1
        row_indices = offsets_to_row_indices(np.searchsorted(positions, offsets))
        language_keys = chunk["language_key"].to_numpy()[row_indices]
        starts = offsets[row_indices]
        prev_tokens = [
            tokens[np.maximum(positions - lag, starts)] for lag in range(1, length)
        ]
        contexts = (
            reduce(
                _extend_context_keys, reversed(prev_tokens[:num_words]), language_keys
            )
            for num_words in range(length)
        )
        columns = {
            "word": tokens[positions],
            "home": slice_ids[np.maximum(positions - 2, starts)].astype(np.uint8),
        }
        columns["readers"] = np.full(len(positions), 1 << number, _SLICE_MASK_TYPE)
        return pa.record_batch(
            columns
            | dict(zip(_context_columns(length), contexts))
            | dict.fromkeys(_COUNT_TYPES, np.ones_like(positions))
        )

    return coalesce_batches(
        map(extract_from_chunk, iter_chunks(batches, column="tokens"))
    )


def _extract_suffixes(batches: Batches, length: int) -> Iterator[Entries]:
    """Extract suffixes of the given length from longer n-grams. Each contributes 1 to an adjusted count."""
    for ngrams in map(_ngram_codec(length).unpack, batches):
        yield ngrams | {"adjusted": np.ones_like(ngrams["adjusted"])}


def _count_ngrams_by_length(
    texts: DataFrame, order: int, interim: Interim
) -> tuple[dict[int, list[DataFrame]], int, Broadcast]:
    """Return the checkpointed `_counted` slices for each length, the shard count per slice, and the skewed contexts.

    Unigrams are shared by all slices, so they are stored as a single slice.
    """
    tokens = texts.mapInArrow(
        _tokenize, "language_key long, tokens binary, text_bytes long"
    )
    tokens = interim.written(tokens, "training")
    total_bytes = tokens.agg(F.sum("text_bytes")).first()[0] or 0
    slices = (
        min(MAX_SLICES, total_bytes // TEXT_BYTES_PER_SLICE + 1) if order > 1 else 1
    )
    shards = get_shard_count(
        texts.sparkSession, total_bytes, slices * TEXT_BYTES_PER_SHARD
    )
    num_tasks = get_task_count(texts.sparkSession, shards)
    coalesced_tokens = tokens.coalesce(num_tasks)
    skewed_contexts = _find_skewed_contexts(coalesced_tokens, order, slices * shards)

    def write_counts(
        rows: DataFrame, entries_of: EntryExtractor, length: int
    ) -> DataFrame:
        return interim.written(
            _counted(rows, entries_of, length, skewed_contexts, shards), "counts"
        )

    slice_extractors = (
        partial(_extract_ngrams, length=order, number=slice_id, slices=slices)
        for slice_id in range(slices)
    )
    counts = {
        order: [
            write_counts(coalesced_tokens, extractor, order)
            for extractor in slice_extractors
        ]
    }
    interim.release(tokens)
    for length in range(order - 1, 0, -1):
        higher_order_counts = (
            counts[length + 1]
            if length > 1
            else [union_all(counts[2]).coalesce(num_tasks)]
        )
        suffix_extractor = partial(_extract_suffixes, length=length)
        counts[length] = [
            write_counts(
                ngrams.select(*_ngram_codec(length).types), suffix_extractor, length
            )
            for ngrams in higher_order_counts
        ]
    return counts, shards, skewed_contexts


def _find_skewed_contexts(tokens: DataFrame, order: int, shards: int) -> Broadcast:
    """Broadcast the contexts that would fill about a quarter of a shard or more. The choice does not affect results."""

    def count_frequent_contexts(batches: Batches) -> Batches:
        for ngrams in _extract_ngrams(batches, order):
            keys, counts = np.unique(
                [ngrams[name] for name in _context_columns(order)], return_counts=True
            )
            is_frequent = 4 * shards * counts >= len(ngrams["word"])
            yield pa.record_batch(
                [keys[is_frequent], counts[is_frequent]], ["key", "count"]
            )

    totals = (
        tokens.mapInArrow(count_frequent_contexts, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("frequency"))
    )
    with Interim() as interim:
        top_contexts = collect_most_frequent(
            interim.written(totals, "contexts"), min(4 * shards * order, MAX_HOT_NGRAMS)
        )
    return tokens.sparkSession.sparkContext.broadcast(
        pd.Index(top_contexts["key"].to_numpy())
    )


def _counted(
    rows: DataFrame,
    entries_of: EntryExtractor,
    length: int,
    crowded: Broadcast,
    shards: int,
) -> DataFrame:
    """Aggregate the counts of each distinct n-gram and return them in packed rows.

    N-grams that share a context go to the same shard and are contiguous in one packed row. Skewed contexts (`crowded`)
    are sharded by the full n-gram key instead, so each shard holds part of the context.
    """
    codec = _ngram_codec(length)
    context_col = _context_columns(length)[-1]

    def aggregate_counts(ngrams: Entries) -> Entries:
        codes, keys = pd.factorize(
            _extend_context_keys(ngrams[context_col], ngrams["word"])
        )
        unique_indices = np.empty(len(keys), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        sums = {name: np.bincount(codes, ngrams[name]) for name in _COUNT_TYPES}
        if length == 1:
            sums["readers"] = np.zeros(len(keys), _SLICE_MASK_TYPE)
            np.bitwise_or.at(sums["readers"], codes, ngrams["readers"])
        return {
            name: values[unique_indices]
            for name, values in ngrams.items()
            if name not in sums
        } | sums

    def pack_by_shard(batches: Batches) -> Batches:
        for ngrams in map(aggregate_counts, entries_of(batches)):
            is_skewed = crowded.value.get_indexer(ngrams[context_col]) >= 0
            shard_keys = np.where(
                is_skewed,
                _extend_context_keys(ngrams[context_col], ngrams["word"]),
                ngrams[context_col],
            )
            yield codec.pack("shard", assign_shards(shard_keys, shards), ngrams)

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        ngrams = aggregate_counts(codec.unpack(shard))
        sort_indices = np.argsort(ngrams[context_col])
        # Cluster contexts with the same suffix so that the shorter context keys compress well.
        for shorter_col in reversed(_context_columns(length - 1)):
            sort_indices = sort_indices[
                np.argsort(
                    ngrams[shorter_col].astype(np.uint16)[sort_indices], kind="stable"
                )
            ]
        ngrams = {name: values[sort_indices] for name, values in ngrams.items()}
        context_start = np.maximum.accumulate(
            np.arange(len(sort_indices)) * run_start_mask(ngrams[context_col])
        )
        return pa.Table.from_batches(
            [codec.pack("row", context_start // ENTRIES_PER_ROW, ngrams, uncut=True)]
        )

    return (
        rows.mapInArrow(pack_by_shard, codec.schema("shard"))
        .groupBy("shard")
        .applyInArrow(aggregate_shard, codec.schema("row"))
    )
