"""Deduplicate exact and near-duplicate texts, so that repeated text does not bias a language's statistics.

A text's *sketch* is a bottom-k MinHash: the smallest hashes among all of its five-word shingles. A text is an
*original* if most of those hashes appear in no earlier sketch in the same language. Only the first of a set of exact
duplicates can be an original, and a near-duplicate with a fifth of its shingles changed is misclassified as one about
once in 10,000 times.

Only built-in SQL functions are used. Texts are never compared pairwise, so the cost is linear for any group size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    xxhash64,
    zeroifnull,
)

from hashmark.llm.checkpoints import CheckpointWriter, written
from hashmark.llm.words import split_words

SHINGLE_WORDS = 5
SKETCH_SHINGLES = 32
# Maximum number of 64-bit rows in the broadcast bitmap. Affects performance only.
BITMAP_SLOTS = 1 << 18


def find_originals(
    texts: DataFrame,
    key: str,
    among: DataFrame | None = None,
    write: CheckpointWriter = written,
) -> DataFrame:
    """Return `n_rows` and an `original` flag for each `key`. `texts` has `lang` and `text`; smaller keys are earlier.

    If `among` is given, only its keys are considered. The filter is applied to the sketches, so no text is shuffled.
    `write` checkpoints the sketches.
    """
    tokenized = texts.select(key, "lang", split_words(col("text")).alias("words"))
    sketches = tokenized.select(key, "lang", _sketch(col("words")).alias("sketch"))
    if among is not None:
        sketches = sketches.join(among.select(key).distinct(), key)
    sketches = write(sketches, "sketches")
    shingles = sketches.select(key, "lang", explode("sketch").alias("shingle"))
    first_occurrences = shingles.groupBy(xxhash64("lang", "shingle")).agg(
        F.min(key).alias(key)
    )
    sizes = sketches.groupBy(key).agg(
        count("*").alias("n_rows"), F.max(size("sketch")).alias("size")
    )
    is_original = (2 * zeroifnull("count") > col("size")).alias("original")
    return sizes.join(first_occurrences.groupBy(key).count(), key, "left").select(
        key, "n_rows", is_original
    )


def deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return one `lang` and `text` row per original. A bitmap filter lets most unique texts skip the shuffle."""
    hashed = texts.select("lang", "text", xxhash64("lang", "text").alias("digest"))
    duplicates = written(
        find_originals(hashed, "digest").filter("n_rows > 1 OR NOT original"), "copied"
    )
    slot = pmod(shiftright("digest", 6), lit(BITMAP_SLOTS))
    bit = expr("shiftleft(1L, int(digest & 63))")
    bitmap = written(
        duplicates.groupBy(slot.alias("slot")).agg(bit_or(bit).alias("mask")), "bitmap"
    )
    with_mask = hashed.withColumn("slot", slot).join(broadcast(bitmap), "slot", "left")
    in_bitmap = zeroifnull("mask").bitwiseAND(bit) != 0
    deduped = (
        with_mask.filter(in_bitmap)
        .dropDuplicates(["digest"])
        .join(duplicates.filter("NOT original"), "digest", "left_anti")
    )
    return (
        with_mask.filter(~in_bitmap)
        .select("lang", "text")
        .union(written(deduped.select("lang", "text"), "folded"))
    )


def _sketch(words: Column) -> Column:
    """Return the smallest distinct shingle hashes. A text that is empty or shorter than a shingle counts as one."""
    starts = sequence(lit(1), greatest(size(words) - SHINGLE_WORDS + 1, lit(1)))
    shingles = transform(
        starts, lambda start: xxhash64(F.slice(words, start, SHINGLE_WORDS))
    )
    return F.slice(sort_array(array_distinct(shingles)), 1, SKETCH_SHINGLES)
