"""Classify quality by perplexity under a modified Kneser-Ney model of trusted text, with per-language thresholds.

Each language has its own interpolated model, and all are stored in one table. `hashmark.llm.kneser_ney` estimates them.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    exp,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from hashmark.llm.checkpoints import (
    Interim,
    CheckpointWriter,
    freeing_shuffles,
    lookup,
    written,
)
from hashmark.llm.documents import select_documents, language_join_key
from hashmark.llm.kneser_ney import all_ngrams, estimate_weights
from hashmark.llm.ngrams import MAX_HOT_NGRAMS, mean_losses
from hashmark.llm.originals import find_originals
from hashmark.llm.shards import PACKED_READ_CONF
from hashmark.llm.summaries import compute_quantiles

# Affects performance only. Each model slice adds another scan of the texts being scored.
MAX_SLICES = 6
# Maximum number of 64-bit rows in the broadcast id bitmap. Affects performance only.
MAX_BITMAP_SLOTS = 1 << 20
# A worker processes a few megabytes at a time, so a minute without I/O means it has hung. Killing it lets Spark retry
# the task, which would otherwise block indefinitely.
MODEL_CONF = PACKED_READ_CONF | {
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "60s",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}


@dataclass(frozen=True)
class KneserNey:
    """A model holding the `weights` of all n-grams up to `order`, in the format described in `hashmark.llm.ngrams`."""

    weights: DataFrame
    order: int

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 3, write: CheckpointWriter = written
    ) -> "KneserNey":
        """Train one model per `lang` on all of `docs`, using aggregations and joins. `write` checkpoints the result."""
        if order < 1:
            raise ValueError("The order must be at least 1.")
        with freeing_shuffles(docs.sparkSession, MODEL_CONF):
            return cls(estimate_weights(_with_language_key(docs), order, write), order)

    def losses(self, docs: DataFrame, hot_ngrams: int = MAX_HOT_NGRAMS) -> DataFrame:
        """Return `n_words` and `loss` (log perplexity) for each `doc_id`. The loss is 0 for an unknown language."""
        extract_ngrams = partial(all_ngrams, order=self.order)
        with freeing_shuffles(docs.sparkSession, MODEL_CONF):
            losses = mean_losses(
                _with_language_key(docs),
                extract_ngrams,
                self.weights,
                ["weight"],
                hot_ngrams,
                MAX_SLICES,
            )
        return losses.withColumnRenamed("weight", "loss")


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    quantile: float = 0.99,
    slack: float = 2.0,
    min_words: int = 20,
    min_calibration_docs: int = 10,
) -> DataFrame:
    """Reject documents whose perplexity is too high under a model trained on trusted text in their language.

    `trusted` lists the `doc_id`s known to be good. Exact and near-duplicates among them count once, so the threshold
    is not calibrated on text that a model has memorised. For the same reason the models are cross-fitted: documents
    are split into two folds by a hash of the text, and each fold is scored by a model trained on all trusted text in
    the other. Every trusted document is thus used for both training and calibration, and identical texts score equally.

    On a log scale, a language's threshold is `slack` times as far above the median perplexity of its trusted documents
    as their `quantile` is. There is no lower bound, so text that only repeats common words passes;
    `hashmark.llm.rules` catches that case.

    Texts under `min_words` have such high variance that this kind of threshold would pass them all, so they use the
    `quantile` of the short trusted texts without slack. Those are rare, so they are pooled across languages, each
    measured relative to the median of the longer texts in its language.

    Returns one row per document: `doc_id`, `n_words`, `perplexity`, `max_perplexity` and `kept`. The threshold is
    inclusive. A null or empty text is rejected. With fewer than `min_calibration_docs` calibration documents, the
    threshold is null and the text is kept. If the other fold has no trusted text in the same language, the perplexity
    is also null. A null `lang` is treated as a separate language. Rows that share an id are scored together as one
    document. Rows with a null id and any other columns are ignored.
    """
    texts = select_documents(docs, language_join_key())
    fold = pmod(xxhash64("text"), lit(2))
    with Interim() as sketches:
        originals = find_originals(
            _prefilter_by_ids(texts, trusted),
            "doc_id",
            among=trusted,
            write=sketches.written,
        )
        trusted_flags = originals.select("doc_id", col("original").alias("trusted"))
        doc_metadata = (
            texts.groupBy("doc_id")
            .agg(F.max("lang").alias("lang"))
            .join(trusted_flags, "doc_id", "left")
        )
        doc_metadata = written(doc_metadata, "register")

    def score_fold(fold_id: int) -> DataFrame:
        trusted_ids = doc_metadata.filter("trusted").select("doc_id")
        training = _prefilter_by_ids(texts.filter(fold != fold_id), trusted_ids).join(
            trusted_ids, "doc_id", "left_semi"
        )
        with Interim() as models:
            model = KneserNey.train(training, order, models.written)
            return written(model.losses(texts.filter(fold == fold_id)), "losses")

    # A document can appear in both folds only if several rows share its id.
    n_tokens = col("n_words") + 1
    agg_exprs = F.sum("n_words").alias("n_words"), (
        F.sum(col("loss") * n_tokens) / F.sum(n_tokens)
    ).alias("loss")
    losses = score_fold(0).union(score_fold(1)).groupBy("doc_id").agg(*agg_exprs)
    scored = written(losses.join(doc_metadata, "doc_id"), "losses")

    def calibrate(df: DataFrame, keys: list[str], value: Column) -> DataFrame:
        quantiles = compute_quantiles(
            df, keys, value, {"median": 0.5, "upper": quantile}
        )
        return quantiles.filter(col("observations") >= min_calibration_docs)

    has_score = (col("n_words") > 0) & (col("loss") > 0)
    is_short = col("n_words") < min_words
    held_out = scored.filter(col("trusted") & has_score)
    lang_stats = lookup(
        calibrate(held_out.filter(~is_short), ["lang"], col("loss")), "limits"
    )
    pooled = calibrate(
        held_out.filter(is_short).join(lang_stats, "lang"),
        [],
        col("loss") - col("median"),
    ).first()
    margin = when(is_short, pooled["upper"] if pooled else None).otherwise(
        slack * (col("upper") - col("median"))
    )
    max_loss = when(has_score, col("median") + margin)
    return scored.join(lang_stats, "lang", "left").select(
        "doc_id",
        "n_words",
        when(col("loss") > 0, exp("loss")).alias("perplexity"),
        exp(max_loss).alias("max_perplexity"),
        ((col("n_words") > 0) & coalesce(col("loss") <= max_loss, lit(True))).alias(
            "kept"
        ),
    )


def _prefilter_by_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the texts whose `doc_id` is in `ids`, without a shuffle. An exact join must follow to drop false positives.

    The bitmap is probed in SQL so that a task that goes on to tokenize needs only one Python worker. An executor keeps
    every worker it has started and reuses them in turn, so each grows to the memory footprint of the largest step.
    """
    id_hash = xxhash64(col("doc_id").cast("long"))
    n_slots = min(MAX_BITMAP_SLOTS, ids.count() + 1)
    slot = pmod(shiftright(id_hash, 6), lit(n_slots))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap = broadcast(ids.groupBy(slot.alias("slot")).agg(bit_or(bit).alias("mask")))
    return texts.join(
        bitmap, (slot == col("slot")) & (col("mask").bitwiseAND(bit) != 0), "left_semi"
    )


def _with_language_key(docs: DataFrame) -> DataFrame:
    return select_documents(docs, xxhash64(language_join_key()).alias("language_key"))
