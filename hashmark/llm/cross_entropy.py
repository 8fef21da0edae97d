"""Rank documents by cross-entropy difference: how much closer they are to a target corpus than to their own.

The two word-bigram models are *matched*: they share a vocabulary and use the same smoothing, so a difference in loss
reflects the texts rather than vocabulary coverage. The settings follow Moore and Lewis (2010): absolute discounting of
0.7 and a minimum count of two for words and bigrams. Unlike in that paper, the vocabulary is built from both the target
and the background, so a corpus word keeps its own token even if it never occurs in the target.

Out-of-vocabulary (OOV) words are bucketed by their last byte. With a single OOV token, a text made up entirely of
garbled words would have a normal loss under both models.

The vocabulary size is unbounded. The most frequent words are broadcast. Bigrams containing any other word are extracted
and resolved to token IDs with a join, so the texts themselves are never shuffled or copied.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hashmark.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    offsets_to_row_indices,
)
from hashmark.llm.checkpoints import Interim, CheckpointWriter, written
from hashmark.llm.documents import select_documents
from hashmark.llm.ngrams import (
    MAX_HOT_NGRAMS,
    NgramExtractor,
    quantize_weight,
    mean_losses,
    build_model_table,
)
from hashmark.llm.shards import (
    pack_by_destination,
    assign_shards,
    get_corpus_shard_count,
    unpack,
)
from hashmark.llm.summaries import BloomFilter, collect_most_frequent
from hashmark.llm.words import Words, iter_chunks
from hashmark.operators.ordered import with_running_sums

DISCOUNT = 0.7
MIN_COUNT = 2
# Additive smoothing for unigram counts, since a word may occur in only one of the two corpora.
PRIOR_COUNT = 0.5

SIDES = ("target", "background")
TEXT_BYTES_PER_SHARD = 8 << 20
# Limits the broadcast word hashes to 8 MB.
MAX_BROADCAST_WORDS = 1 << 20

# Token IDs below the boundary token represent OOV words, bucketed by their last byte.
_BOUNDARY, _FIRST_WORD = 256, 257
# Sentinel above any real frequency, which ensures the weights of broadcast words are also broadcast.
_ALWAYS_HOT_FREQUENCY = 1 << 62


@dataclass(frozen=True)
class SharedVocabulary:
    """A vocabulary of `size` tokens, with one token ID per known word.

    `common` holds the hashes of the most frequent words in token ID order. The remaining words are in `rare`, a lookup
    table of `word` and `token`, and pass the Bloom filter `maybe_rare`. Both are None if every word is broadcast.
    """

    common: Broadcast
    rare: DataFrame | None
    size: int
    maybe_rare: BloomFilter | None

    @classmethod
    def of(cls, texts: DataFrame, broadcast_words: int) -> "SharedVocabulary":
        """Build a vocabulary from the words that occur at least `MIN_COUNT` times."""
        spark = texts.sparkSession
        counts = texts.mapInArrow(_count_words, "word long, count long")
        frequencies = counts.groupBy("word").agg(F.sum("count").alias("frequency"))
        vocab_df = written(frequencies.where(col("frequency") >= MIN_COUNT), "words")
        size = _FIRST_WORD + vocab_df.count()
        if size >= math.isqrt(1 << 63):
            raise ValueError(
                f"The bigrams of {size} tokens can't be numbered in 64 bits."
            )

        common = collect_most_frequent(vocab_df, broadcast_words).sort_by(
            [("frequency", "descending"), ("word", "ascending")]
        )
        first_rare, rare = _FIRST_WORD + len(common), None
        if first_rare < size:
            rare_words = (
                vocab_df.where(col("frequency") < common["frequency"][-1].as_py())
                if len(common)
                else vocab_df
            )
            indexed = with_running_sums(
                rare_words.select("word", lit(1).alias("one")),
                ["one"],
                ["word"],
                ["one"],
            )
            rare = written(
                indexed.select(
                    "word", (first_rare - 1 + col("running_one")).alias("token")
                ),
                "rare",
            )
        maybe_rare = None if rare is None else BloomFilter(rare, "word")
        return cls(
            spark.sparkContext.broadcast(pd.Index(common["word"].to_numpy())),
            rare,
            size,
            maybe_rare,
        )

    @property
    def first_rare(self) -> int:
        """The first rare token ID. Tasks can resolve lower IDs without a join."""
        return _FIRST_WORD + len(self.common.value)

    def with_rare_words(
        self, checkpoint: CheckpointWriter, *dfs: DataFrame
    ) -> list[DataFrame]:
        """Append rows with a null `text` and a `rare` array holding the keys of the bigrams that need a join to resolve.

        Appended rows inherit the other columns of their source row, whose own `rare` is null. `checkpoint` materializes
        them for reuse in later passes.
        """
        text_dfs = [
            texts.withColumn("rare", lit(None).cast("array<long>")) for texts in dfs
        ]
        if self.rare is None:
            return text_dfs
        rare_dfs = (self._rare_bigrams(texts, checkpoint) for texts in dfs)
        return [
            texts.unionByName(bigrams, allowMissingColumns=True)
            for texts, bigrams in zip(text_dfs, rare_dfs)
        ]

    def _rare_bigrams(
        self, texts: DataFrame, checkpoint: CheckpointWriter
    ) -> DataFrame:
        keyed = texts.withColumn("digest", F.hash("text"))
        key_schema = keyed.drop("text").schema
        schema = f"{key_schema.toDDL()}, first long, first_word long, second long, second_word long"
        extract_bigrams = partial(
            _extract_unresolved_bigrams, common=self.common, maybe_rare=self.maybe_rare
        )
        with Interim() as interim:
            bigrams = keyed.mapInArrow(extract_bigrams, schema)
            for position in ("first", "second"):
                bigrams, word = interim.written(bigrams, "asked"), col(
                    f"{position}_word"
                )
                joined = bigrams.where(word.isNotNull()).join(
                    self.rare, word == col("word"), "left"
                )
                resolved = joined.withColumn(
                    position, coalesce("token", position)
                ).select(bigrams.columns)
                bigrams = (
                    bigrams.where(word.isNull())
                    .union(resolved)
                    .drop(f"{position}_word")
                )
            keys = collect_list((col("first") + 1) * self.size + col("second"))
            return checkpoint(
                bigrams.groupBy(key_schema.names).agg(keys.alias("rare")),
                "rare-bigrams",
            )

    def ngrams_of(self) -> NgramExtractor:
        """Return the n-gram extractor that tasks apply to the output of `with_rare_words`."""
        return partial(
            _extract_ngrams,
            common=self.common,
            maybe_rare=self.maybe_rare,
            size=self.size,
        )


@dataclass(frozen=True)
class MatchedModels:
    """Target and background models stored in one `weights` table, in the format described in `hashmark.llm.ngrams`."""

    vocabulary: SharedVocabulary
    weights: DataFrame

    @classmethod
    def train(
        cls,
        target: DataFrame,
        background: DataFrame,
        broadcast_words: int = MAX_BROADCAST_WORDS,
    ) -> "MatchedModels":
        """Train the models on every `text` in both DataFrames. `broadcast_words` does not affect the results."""
        corpora = _select_text(target), _select_text(background)
        vocabulary = SharedVocabulary.of(corpora[0].union(corpora[1]), broadcast_words)
        with Interim() as interim:
            return cls.estimate(
                vocabulary, vocabulary.with_rare_words(interim.written, *corpora)
            )

    @classmethod
    def estimate(
        cls, vocabulary: SharedVocabulary, corpora: list[DataFrame]
    ) -> "MatchedModels":
        """Estimate the models from target and background corpora already prepared by `with_rare_words`."""
        with Interim() as interim:
            return cls._from_counts(
                vocabulary,
                interim.written(_count_ngrams(corpora, vocabulary), "counts"),
            )

    @classmethod
    def _from_counts(
        cls, vocabulary: SharedVocabulary, counts: DataFrame
    ) -> "MatchedModels":
        bigrams = counts.where(col("key") >= vocabulary.size).withColumns(
            {
                "first": expr(f"key div {vocabulary.size} - 1"),
                "second": col("key") % vocabulary.size,
            }
        )
        unigrams = written(
            _unigram_statistics(counts, bigrams, vocabulary.size), "unigrams"
        )

        def select_unigram_stat(
            position: str, get_stat: Callable[[Column], Column]
        ) -> DataFrame:
            stat_columns = [
                get_stat(col(corpus)).alias(f"{corpus}_{position}") for corpus in SIDES
            ]
            return unigrams.select(col("key").alias(position), *stat_columns)

        def unigram_weight(corpus: str) -> Column:
            return quantize_weight(
                log(col(f"{corpus}.chance") * col(f"{corpus}.backoff"))
            ).alias(corpus)

        def bigram_weight(corpus: str) -> Column:
            gain = try_divide(
                _discounted_count(corpus),
                col(f"{corpus}_first") * col(f"{corpus}_second"),
            )
            return quantize_weight(log1p(zeroifnull(gain))).alias(corpus)

        unigram_freq = col("target.count") + col("background.count") + 1
        unigram_freq = when(
            col("key") < vocabulary.first_rare, _ALWAYS_HOT_FREQUENCY
        ).otherwise(unigram_freq)
        unigram_weights = unigrams.select(
            "key", unigram_freq.alias("frequency"), *map(unigram_weight, SIDES)
        )
        bigram_weights = bigrams.join(
            select_unigram_stat(
                "first", lambda stats: stats["count"] * stats["backoff"]
            ),
            "first",
        )
        bigram_weights = bigram_weights.join(
            select_unigram_stat("second", lambda stats: stats["chance"]), "second"
        )
        bigram_freq = (col("target") + col("background")).alias("frequency")
        bigram_weights = bigram_weights.select(
            "key", bigram_freq, *map(bigram_weight, SIDES)
        )
        return cls(
            vocabulary,
            written(
                build_model_table(unigram_weights.union(bigram_weights), SIDES),
                "weights",
            ),
        )

    def score(self, docs: DataFrame, hot_ngrams: int = MAX_HOT_NGRAMS) -> DataFrame:
        """Score arbitrary documents. See `cross_entropy_difference` for the output."""
        with Interim() as interim:
            return self.score_prepared(
                *self.vocabulary.with_rare_words(
                    interim.written, select_documents(docs)
                ),
                hot_ngrams,
            )

    def score_prepared(
        self, texts: DataFrame, hot_ngrams: int = MAX_HOT_NGRAMS
    ) -> DataFrame:
        """Score documents already prepared by `with_rare_words`."""
        broadcast_limit = self.vocabulary.first_rare + hot_ngrams
        losses = mean_losses(
            texts,
            self.vocabulary.ngrams_of(),
            self.weights,
            SIDES,
            broadcast_limit,
            is_text=isnull("rare"),
        )
        loss_columns = [col(corpus).alias(f"{corpus}_loss") for corpus in SIDES]
        score = (col("target") - col("background")).alias("score")
        return written(losses, "losses").select(
            "doc_id", "n_words", *loss_columns, score
        )


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Score each document against the `target` corpus, using all of `docs` as the background corpus.

    Returns one row per document: `doc_id`, `n_words`, `target_loss` and `background_loss` in nats per token, and
    `score` (target loss minus background loss). Lower scores are closer to the target; identical texts score the same.

    A null or empty text is scored on its end-of-text token only. If the target has no text, its model is uniform. Every
    row is used for training, and rows with the same ID are scored together as one document. Rows with a null ID and
    extra columns are ignored. `broadcast_words` does not affect the results.
    """
    target = _select_text(target)
    docs = select_documents(docs)
    vocabulary = SharedVocabulary.of(target.union(_select_text(docs)), broadcast_words)
    with Interim() as interim:
        target, docs = vocabulary.with_rare_words(interim.written, target, docs)
        return MatchedModels.estimate(vocabulary, [target, docs]).score_prepared(docs)


def _select_text(df: DataFrame) -> DataFrame:
    return df.select(col("text").cast("string"))


def _tokenize(
    words: Words, common: Broadcast, maybe_rare: BloomFilter | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token IDs, a mask of the tokens that the rare-word join may replace, and the word hashes.

    A boundary token ends each text and starts the next.
    """
    hashes = words.hashes().view(np.int64)
    vocab_indices = common.value.get_indexer(hashes)
    is_uncommon = vocab_indices < 0
    needs_lookup = np.zeros(len(words), bool)
    end_offsets = words.bounds[1:]
    tokens = np.where(
        is_uncommon, words.data[words.stops - 1], vocab_indices + _FIRST_WORD
    )
    if maybe_rare is not None:
        needs_lookup[is_uncommon] = maybe_rare.passes(hashes[is_uncommon])
    return (
        np.insert(tokens, end_offsets, _BOUNDARY),
        np.insert(needs_lookup, end_offsets, False),
        hashes,
    )


def _extract_ngrams(
    chunk: pa.RecordBatch,
    words: Words,
    common: Broadcast,
    maybe_rare: BloomFilter | None,
    size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all unigrams and bigrams, along with their row indices.

    Bigrams from `_extract_unresolved_bigrams` arrive in separate rows. A unigram's key is its token ID, and a bigram's
    key is `(first + 1) * size + second`.
    """
    tokens, needs_lookup, _ = _tokenize(words, common, maybe_rare)
    row_indices = offsets_to_row_indices(lengths_to_offsets(words.counts + 1))
    is_text = chunk["rare"].is_null().to_numpy(zero_copy_only=False)
    is_resolved = is_text[row_indices] & ~needs_lookup & ~np.roll(needs_lookup, 1)
    bigrams, (rare_keys, offsets) = (
        np.roll(tokens, 1) + 1
    ) * size + tokens, flatten_lists(chunk["rare"])
    keys = np.concatenate(
        [tokens[is_resolved], rare_keys % size, bigrams[is_resolved], rare_keys]
    )
    return keys, np.concatenate(
        [row_indices[is_resolved], offsets_to_row_indices(offsets)] * 2
    )


def _extract_unresolved_bigrams(
    batches: Iterator[pa.RecordBatch], common: Broadcast, maybe_rare: BloomFilter
) -> Iterator[pa.RecordBatch]:
    """Yield the bigrams that may contain a rare word, with both token IDs and the word hashes to look up."""
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        tokens, needs_lookup, hashes = _tokenize(words, common, maybe_rare)
        hashes = np.insert(hashes, words.bounds[1:], 0)
        end_indices = np.flatnonzero(needs_lookup | np.roll(needs_lookup, 1))
        bigrams = chunk.drop_columns("text").take(
            offsets_to_row_indices(lengths_to_offsets(words.counts + 1))[end_indices]
        )
        for position, indices in (("first", end_indices - 1), ("second", end_indices)):
            bigrams = bigrams.append_column(position, pa.array(tokens[indices]))
            bigrams = bigrams.append_column(
                f"{position}_word",
                pa.array(hashes[indices], mask=~needs_lookup[indices]),
            )
        yield bigrams


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        hashes, counts = np.unique(Words(chunk["text"]).hashes(), return_counts=True)
        yield pa.record_batch([hashes.view(np.int64), counts], ["word", "count"])


def _count_ngrams(corpora: list[DataFrame], vocabulary: SharedVocabulary) -> DataFrame:
    """Count each n-gram `key` per corpus. Map-side aggregation keeps frequent n-grams from skewing the shuffle."""
    corpora = [df.select("text", "rare") for df in corpora]
    num_shards = get_corpus_shard_count(
        corpora[0].union(corpora[1]), TEXT_BYTES_PER_SHARD
    )
    extract_ngrams = vocabulary.ngrams_of()
    size = vocabulary.size

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch], is_target: bool
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            keys, counts = np.unique(
                extract_ngrams(chunk, Words(chunk["text"]))[0], return_counts=True
            )
            shard_ids = assign_shards(keys, num_shards)
            target_flags = np.full(len(keys), is_target)
            packed = pack_by_destination(
                "shard",
                shard_ids,
                key=keys,
                count=counts.astype(np.int32),
                is_target=target_flags,
            )
            yield from packed.to_batches()

    def merge_counts(shard: pa.Table) -> pa.Table:
        partial_keys, counts, is_target = unpack(shard, "key", "count", "is_target")
        keys, key_indices = np.unique(partial_keys, return_inverse=True)
        totals = np.array(
            [
                np.bincount(key_indices, counts * mask)
                for mask in (is_target, ~is_target)
            ],
            np.int64,
        )
        keep_mask = (keys < size) | (totals.max(axis=0) >= MIN_COUNT)
        return pa.table([keys[keep_mask], *totals[:, keep_mask]], ["key", *SIDES])

    schema = "shard int, key array<long>, count array<int>, is_target array<boolean>"
    target, background = (
        df.mapInArrow(partial(emit_partial_counts, is_target=df is corpora[0]), schema)
        for df in corpora
    )
    return (
        target.union(background)
        .groupBy("shard")
        .applyInArrow(merge_counts, "key long, target long, background long")
    )


def _discounted_count(corpus: str) -> Column:
    return when(col(corpus) >= MIN_COUNT, col(corpus) - DISCOUNT).otherwise(0.0)


def _unigram_statistics(counts: DataFrame, bigrams: DataFrame, size: int) -> DataFrame:
    """Compute each token's `count`, smoothed probability (`chance`) and `backoff` probability mass in each corpus."""
    tokens = (
        counts.sparkSession.range(size)
        .toDF("key")
        .join(counts.where(col("key") < size), "key", "left")
    )
    totals = (
        counts.where(col("key") < size)
        .agg(*[zeroifnull(F.sum(corpus)).alias(corpus) for corpus in SIDES])
        .first()
    )

    def sum_discounted_counts(corpus: str) -> Column:
        retained_count = when(col(corpus) >= MIN_COUNT, col(corpus))
        return (F.sum(retained_count) - DISCOUNT * F.count(retained_count)).alias(
            f"{corpus}_spent"
        )

    def build_stats_struct(corpus: str) -> Column:
        count = zeroifnull(corpus)
        probability = (count + PRIOR_COUNT) / (totals[corpus] + PRIOR_COUNT * size)
        backoff = 1 - zeroifnull(try_divide(f"{corpus}_spent", count))
        return struct(
            count.alias("count"), probability.alias("chance"), backoff.alias("backoff")
        ).alias(corpus)

    context_totals = bigrams.groupBy(col("first").alias("key")).agg(
        *map(sum_discounted_counts, SIDES)
    )
    return tokens.join(context_totals, "key", "left").select(
        "key", *map(build_stats_struct, SIDES)
    )
