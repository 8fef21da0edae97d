"""Quality rules based on repetition and on a document's distance from its language's reference distributions.

Each text gets two histograms: character classes, and the language's most frequent words plus one bin for all others.
Both are compared with the language's reference by Jensen-Shannon distance. Only built-in SQL functions are used, and
documents are scored map-side: only sketches, duplicate texts, word counts and references are shuffled.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from hashmark.llm.checkpoints import lookup, written
from hashmark.llm.documents import language_join_key, quoted
from hashmark.llm.originals import deduplicate_texts
from hashmark.llm.summaries import compute_quantiles
from hashmark.llm.words import WHITESPACE, split_words

REPEAT_WINDOW = 8
# Normal prose of n words has more than n ** VARIETY_POWER distinct words.
VARIETY_POWER = 0.75
# Weight of one word of normal prose. Weights are integers, so their sums don't depend on aggregation order.
FULL_WEIGHT = 1 << 16

LETTERS = r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]"
SYMBOLS = r"[#*$%&|<>]"
# Whitespace, lowercase or caseless letters, punctuation, uppercase letters, symbols, digits, and "!" or "?".
CHARACTER_CLASSES = (
    WHITESPACE,
    LETTERS,
    r"[.,;:'\"()\-]",
    r"[\p{Lu}\p{Lt}]",
    SYMBOLS,
    r"\p{N}",
    "[!?]",
)
ONLY_LETTERS = r"\A[\p{L}\p{M}]+\z"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 for identical histograms to 1 for disjoint ones.

    Short texts deviate from the reference through sampling noise alone, so each squared distance threshold is raised by
    `noise_allowance` times the expected noise. Histograms are not checked below the `guard_*` minimum sample sizes.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.12
    max_word_distance: float = 0.25
    noise_allowance: float = 3.0
    common_words: int = 16
    guard_characters: int = 100
    guard_words: int = 40
    guard_reference_docs: int = 10


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute `class_shares`, `common_words` and their `word_shares` for each `lang` with enough documents.

    Each class share is the median over all documents, which is robust to junk and very long texts. Word shares are
    pooled over all documents. A document with low lexical diversity is down-weighted to the length of the longest normal
    prose with as many distinct words, so that repetitive text doesn't skew the reference. The last share covers all
    other words. Common words contain only letters, and frequency ties are broken by code-point order.

    Each group of exact or near duplicates counts as one document throughout.
    """
    texts = deduplicate_texts(
        docs.select(language_join_key(), col("text").cast("string")).filter(
            col("text") != ""
        )
    )
    shares = texts.select(
        "lang", posexplode(_eval_once(_class_counts(col("text")), _normalize_counts))
    )
    medians = compute_quantiles(shares, ["lang", "pos"], col("col"), {"median": 0.5})
    ordered_medians = sort_array(collect_list(struct("pos", "median")))["median"]
    medians_by_lang = medians.filter(
        col("observations") >= rules.guard_reference_docs
    ).groupBy("lang")

    diversity_ratio = try_divide(
        size(array_distinct("words")) ** (1 / VARIETY_POWER), size("words")
    )
    weight = ceil(FULL_WEIGHT * least(diversity_ratio, lit(1.0)))
    weighted = texts.withColumn("words", split_words(col("text"))).withColumn(
        "weight", weight
    )
    all_words = weighted.select("lang", "weight", explode("words").alias("word"))
    counts = written(
        all_words.groupBy("lang", "word").agg(F.sum("weight").alias("count")),
        "word-counts",
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    ranked = counts.filter(col("word").rlike(ONLY_LETTERS)).withColumn("rank", rank)
    top_words_by_lang = ranked.filter(col("rank") <= rules.common_words).groupBy("lang")
    top_words = sort_array(collect_list(struct("rank", "word", "count"))).alias("top")
    other_count = col("total") - _array_sum(col("top.count"))
    return (
        medians_by_lang.agg(ordered_medians.alias("class_shares"))
        .join(top_words_by_lang.agg(top_words), "lang", "left")
        .join(counts.groupBy("lang").agg(F.sum("count").alias("total")), "lang", "left")
        .select(
            "lang",
            _normalize_counts(col("class_shares")).alias("class_shares"),
            col("top.word").alias("common_words"),
            _normalize_counts(
                array_append(col("top.count").cast("array<double>"), other_count)
            ).alias("word_shares"),
        )
    )


def apply_rules(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics for `text` and a pass/fail flag to every row. By default, references are built from `docs`.

    - `n_words`, `word_chars`, `n_symbols`; `n_dup_lines`, the non-blank lines that duplicate an earlier line; and
      `n_repeat_words`, the words in 8-word windows that occur more than once, compared by 64-bit hashes.
    - `base_failed`: the text has too few words or too many repeated words.
    - `character_distance` and `word_distance`: null if the text is too short or its language has no reference.
    - `kept`: the base rules pass and no distance exceeds its threshold; a distance equal to the threshold passes.

    A null or empty text has no words and fails. A null `lang` is treated as its own language. Every row is scored,
    including duplicates and rows without an id. Other columns pass through unless they collide with an output column.
    """
    references = (
        build_language_references(docs, rules) if references is None else references
    )
    text, words, hashes, class_counts = map(col, ["text", "words", "hashes", "classes"])
    input_row = struct(*map(quoted, docs.columns)).alias("row")
    scored = (
        docs.select(
            input_row,
            language_join_key(),
            coalesce(text.cast("string"), lit("")).alias("text"),
        )
        .join(lookup(references, "references"), "lang", "left")
        .withColumns({"words": split_words(text), "classes": _class_counts(text)})
        .withColumn("hashes", transform(words, lambda word: xxhash64(word)))
        .withColumn(
            "fours",
            _eval_once(
                _double_window_hashes(hashes, 1),
                lambda bigrams: _double_window_hashes(bigrams, 2),
            ),
        )
        .withColumn("windows", _sorted_windows(col("fours")))
        .withColumn("bins", _word_counts(hashes, col("common_words"), rules))
        .withColumn(
            "bins",
            array_append(
                col("bins").cast("array<double>"), size(words) - _array_sum(col("bins"))
            ),
        )
    )
    n_characters = _array_sum(class_counts)
    n_words = size(words)
    counts = {
        "n_words": n_words,
        "word_chars": n_characters - class_counts[CHARACTER_CLASSES.index(WHITESPACE)],
        "n_symbols": class_counts[CHARACTER_CLASSES.index(SYMBOLS)],
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    char_dist = js_distance(class_counts, col("class_shares"))
    word_dist = js_distance(col("bins"), col("word_shares"))
    distances = {
        "character_distance": when(n_characters >= rules.guard_characters, char_dist),
        "word_distance": when(n_words >= rules.guard_words, word_dist),
    }
    thresholds = {
        "character_limit": _distance_threshold(
            rules.max_character_distance, size(class_counts), n_words, rules
        ),
        "word_limit": _distance_threshold(
            rules.max_word_distance, size("bins"), n_words, rules
        ),
    }
    metrics = (
        {name: count.cast("long") for name, count in counts.items()}
        | distances
        | thresholds
    )
    # The generator blocks predicate pushdown, so the metrics are computed once even if the caller filters on `kept`.
    scored = scored.select(
        "row", inline(array(struct(*[v.alias(name) for name, v in metrics.items()])))
    )

    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    is_outlier = (col("character_distance") > col("character_limit")) | (
        col("word_distance") > col("word_limit")
    )
    passes_rules = ~base_failed & ~coalesce(is_outlier, lit(False))
    output_cols = {name: col(name) for name in counts} | {
        "base_failed": base_failed,
        "kept": passes_rules,
    }
    output_cols |= {name: col(name) for name in distances}
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in output_cols
    ]
    return scored.select(
        *passthrough_cols, *[value.alias(name) for name, value in output_cols.items()]
    )


def js_distance(counts: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between a histogram and a reference distribution."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(
        _normalize_counts(counts), reference, lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return sqrt(F.abs(_array_sum(terms) / 2))


def _distance_threshold(
    max_distance: float, n_bins: Column, n_samples: Column, rules: QualityRules
) -> Column:
    """Adjust a threshold for noise: n samples in k bins have an expected squared distance of about (k - 1) / (8 n ln 2)."""
    expected_noise = try_divide(n_bins - 1, 8 * math.log(2) * n_samples)
    return sqrt(max_distance**2 + rules.noise_allowance * expected_noise)


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `func` to it. Inlined into an array function, it would be evaluated per element."""
    return transform(array(value), func)[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    return _eval_once(
        _array_sum(counts),
        lambda total: transform(counts, lambda count: try_divide(count, total)),
    )


def _class_counts(text: Column) -> Column:
    """Count the characters in each class by removing the classes in turn. The last element counts unclassified ones.

    Most characters are spaces or a-z, so a fast path removes those first.
    """

    def count_classes(
        remaining: Column, patterns: Sequence[str], prior_counts: Sequence[Column | int]
    ) -> Column:
        if not patterns:
            return array(F.length(remaining))

        def prepend_count(stripped: Column) -> Column:
            n_removed = F.length(remaining) - F.length(stripped) + prior_counts[0]
            return concat(
                array(n_removed),
                count_classes(stripped, patterns[1:], [*prior_counts[1:], 0]),
            )

        return _eval_once(
            regexp_replace(remaining, f"{patterns[0]}+", ""), prepend_count
        )

    def count_all(rest: Column, n_spaces: Column) -> Column:
        return count_classes(
            rest,
            CHARACTER_CLASSES,
            [n_spaces, octet_length(text) - octet_length(rest) - n_spaces],
        )

    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    return _eval_once(
        regexp_replace(text, "[a-z ]+", ""),
        lambda rest: _eval_once(n_spaces, lambda n: count_all(rest, n)),
    )


def _word_counts(hashes: Column, common: Column, rules: QualityRules) -> Column:
    """Count the occurrences of each common word. Comparing hashes is much faster than comparing strings."""
    filtered_hashes = [
        array_remove(hashes, xxhash64(get(common, rank)))
        for rank in range(rules.common_words)
    ]
    return F.slice(
        array(*[size(hashes) - size(rest) for rest in filtered_hashes]),
        1,
        array_size(common),
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    return _eval_once(
        lines, lambda non_blank: size(non_blank) - size(array_distinct(non_blank))
    )


def _double_window_hashes(hashes: Column, length: int) -> Column:
    """Combine hashes of `length`-word windows into hashes of windows twice as long; null where one overruns the text."""
    next_hashes = F.slice(hashes, length + 1, size(hashes))
    return zip_with(
        hashes,
        next_hashes,
        lambda first, second: shiftleft(first, length).bitwiseXOR(second),
    )


def _sorted_windows(fourgrams: Column) -> Column:
    """Return each window's `hash` and `start`, sorted by hash, or null if no window can be repeated.

    A repeated window also repeats its five 4-grams, and counting those is much cheaper than sorting.
    """
    n_fourgrams = size(fourgrams) - 3
    n_windows = greatest(size(fourgrams) - REPEAT_WINDOW + 1, lit(0))
    n_repeated = n_fourgrams - size(
        array_distinct(F.slice(fourgrams, 1, greatest(n_fourgrams, lit(0))))
    )
    windows = F.slice(_double_window_hashes(fourgrams, 4), 1, n_windows).alias("hash")
    return when(
        n_repeated >= 5,
        sort_array(arrays_zip(windows, sequence(lit(1), n_windows).alias("start"))),
    )


def _count_repeated_words(windows: Column) -> Column:
    def find_repeated_starts(hashes: Column) -> Column:
        def matches_adjacent(_: Column, i: Column) -> Column:
            return (hashes[i] == get(hashes, i - 1)) | (hashes[i] == get(hashes, i + 1))

        return sort_array(F.filter(windows["start"], matches_adjacent))

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    return zeroifnull(
        _eval_once(
            _eval_once(windows["hash"], find_repeated_starts), count_covered_words
        )
    )
