"""Detect each file's licence by TF-IDF cosine similarity to templates, or inherit it from the nearest licence file.

Only built-in SQL functions are used. Full texts are never shuffled, only term counts and the few candidate passages.
Tables are checkpointed before joins on skewed keys (frequent terms or large directories), so that adaptive query
execution can split the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    exists,
    explode,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from hashmark.llm.checkpoints import written
from hashmark.llm.documents import select_documents
from hashmark.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES

UNRECOGNISED = "NOASSERTION"

LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([._-][^/]*)?$"
# A term is a sequence of letters or a number; a version such as 2.0 is a single term.
TERM = r"[a-z\p{L}]++|\p{N}++(?:\.\p{N}++)*+"
PARAGRAPH_BREAK = r"\n[ \t\r#/*;%!-]*+\n"
COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%)[^\n]*+\n?){2,}+"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect the licence of each file (`doc_id`, `path`, `text`). `templates` holds (licence, text) pairs.

    Returns one row per file with `doc_id`, `path`, `license`, the match `similarity`, `license_doc_id` (the file that
    contains the match) and `inherited`. A file's own notice takes precedence. Otherwise it inherits from the licence
    file in its directory or the nearest ancestor. An unmatched licence file yields NOASSERTION and overrides those in
    higher directories. If no licence is found, the last four columns are null.

    A file with null or empty text can still inherit, but one with a null path cannot. Ties are broken by licence name,
    then by lowest id. Rows with the same id are treated as one file with the maximum path, and all their texts are
    searched. Rows with a null id and any extra columns are ignored.
    """
    files = select_documents(files, col("path").cast("string"))
    paths = files.groupBy("doc_id").agg(F.max("path").alias("path"))
    directory_parts = F.filter(
        split(regexp_replace("path", r"[^/]*$", ""), "/"),
        lambda name: ~name.isin("", "."),
    )
    unrecognised = _match_struct(lit(2), lit(None).cast("double"), lit(UNRECOGNISED))
    direct_match = coalesce("own", when(col("path").rlike(LICENSE_FILE), unrecognised))
    file_matches = paths.join(
        _find_best_matches(files, templates, threshold), "doc_id", "left"
    )
    file_matches = written(
        file_matches.withColumns({"own": direct_match, "directory": directory_parts}),
        "findings",
    )

    resolved_match = coalesce("own", "above")
    return file_matches.join(
        written(_find_inherited_licenses(file_matches), "directories"),
        "directory",
        "left",
    ).select(
        "doc_id",
        "path",
        resolved_match["license"].alias("license"),
        (-resolved_match["negated_similarity"]).alias("similarity"),
        resolved_match["doc_id"].alias("license_doc_id"),
        (resolved_match["doc_id"] != col("doc_id")).alias("inherited"),
    )


def _match_struct(rank: Column, similarity: Column, license_name: Column) -> Column:
    """Build a struct that sorts the best match first."""
    negated_similarity = (-similarity).alias("negated_similarity")
    return struct(
        rank.alias("rank"), negated_similarity, license_name.alias("license"), "doc_id"
    )


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(
        replace(lower(text), lit("licenc"), lit("licens")), lit(TERM), 0
    )


def _candidate_passages() -> Column:
    """Return the passages that may be notices: lines, paragraphs, comment blocks and a licence file's full text."""
    text = col("text")
    full_text = array_compact(array(when(col("path").rlike(LICENSE_FILE), text)))
    comment_blocks = regexp_extract_all(text, lit(COMMENT_BLOCK), 0)
    return array_distinct(
        concat(
            split(text, "\n"), split(text, PARAGRAPH_BREAK), comment_blocks, full_text
        )
    )


def _find_best_matches(
    files: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return the best template match, as `own`, for each file with a passage that meets the similarity threshold.

    The TF-IDF weight is (1 + ln(term count)) * (1 + ln((1 + file count) / (1 + document frequency))). "All rights
    reserved" precedes many licences, so it is used only when nothing else matches.
    """
    doc_freqs = files.select(
        explode(array_distinct(_extract_terms(col("text")))).alias("term")
    )
    doc_freqs = written(
        doc_freqs.groupBy("term").agg(count("*").alias("holders")), "terms"
    )
    tfidf = (1 + log("count")) * (
        1 + log((1 + files.count()) / (1 + zeroifnull("holders")))
    )

    def compute_tfidf(texts: DataFrame, *keys: str) -> DataFrame:
        term_counts = (
            texts.select(*keys, explode("terms").alias("term"))
            .groupBy(*keys, "term")
            .count()
        )
        return term_counts.join(doc_freqs, "term", "left").select(
            *keys, "term", "holders", tfidf.alias("weight")
        )

    names, texts = (
        lit([template[field] for template in templates]).cast("array<string>")
        for field in (0, 1)
    )
    template_terms = files.sparkSession.range(1).select(
        posexplode(texts).alias("template", "text")
    )
    template_terms = template_terms.select(
        "template",
        names[col("template")].alias("license"),
        _extract_terms(col("text")).alias("terms"),
    )
    normalized_weight = col("weight") / sqrt(
        F.sum(col("weight") ** 2).over(Window.partitionBy("template"))
    )
    template_vectors = written(
        compute_tfidf(template_terms, "template", "license")
        .withColumn("unit", normalized_weight)
        .drop("weight"),
        "templates",
    )

    prefilter_terms = _select_prefilter_terms(template_vectors, threshold)
    candidates = F.filter(
        transform(_candidate_passages(), _extract_terms),
        lambda terms: exists(terms, lambda t: t.isin(prefilter_terms)),
    )
    passages = files.select("doc_id", explode(candidates).alias("terms"))
    passages = written(
        passages.withColumn("passage", md5(array_join("terms", " "))), "passages"
    )
    passage_vectors = written(
        compute_tfidf(passages.dropDuplicates(["passage"]), "passage"), "weights"
    )

    norms = passage_vectors.groupBy("passage").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    by_pair = passage_vectors.join(broadcast(template_vectors), "term").groupBy(
        "passage", "template", "license"
    )
    dot_products = by_pair.agg(
        F.sum(col("weight") * col("unit")).alias("product")
    ).join(norms, "passage")
    cosine = F.round(col("product") / col("length"), 9)
    matches = (
        dot_products.filter(cosine >= threshold)
        .groupBy("passage", "license")
        .agg(F.max(cosine).alias("similarity"))
    )
    matches = written(matches, "matches")

    ranked_match = _match_struct(
        (col("license") == ALL_RIGHTS_RESERVED).cast("int"),
        col("similarity"),
        col("license"),
    )
    return (
        passages.join(matches, "passage")
        .groupBy("doc_id")
        .agg(F.min(ranked_match).alias("own"))
    )


def _select_prefilter_terms(template_vectors: DataFrame, threshold: float) -> list[str]:
    """Collect terms such that every match contains at least one. The result is bounded by the template vocabulary.

    A template's most frequent terms are skipped while their cumulative L2 norm in its unit vector is below the
    threshold, because cosine similarity cannot exceed the norm of the shared terms.
    """
    by_doc_freq = Window.partitionBy("template").orderBy(
        desc_nulls_last("holders"), "term"
    )
    cumulative_norms = template_vectors.withColumn(
        "reach", F.round(sqrt(F.sum(col("unit") ** 2).over(by_doc_freq)), 9)
    )
    return [
        row.term
        for row in cumulative_norms.filter(col("reach") >= threshold)
        .select("term")
        .distinct()
        .collect()
    ]


def _find_inherited_licenses(file_matches: DataFrame) -> DataFrame:
    """Return, as `above`, the best licence file match in each `directory` or its nearest ancestor that has one."""
    directory = col("directory")
    license_files = file_matches.filter(col("path").rlike(LICENSE_FILE))
    directory_licenses = license_files.groupBy(directory.alias("ancestor")).agg(
        F.min("own").alias("own")
    )
    ancestors = transform(
        sequence(lit(0), size(directory)), lambda depth: F.slice(directory, 1, depth)
    )
    directories = (
        file_matches.filter(directory.isNotNull()).select(directory).distinct()
    )
    directory_ancestors = directories.withColumn("ancestor", explode(ancestors))
    candidates = directory_ancestors.join(
        written(directory_licenses, "licensed"), "ancestor"
    )
    return candidates.groupBy(directory).agg(
        max_by("own", size("ancestor")).alias("above")
    )
