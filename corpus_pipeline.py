"""Five-stage pipeline that converts raw documents into packed training sequences.

Every stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing `documents` and `labels`.
All stages except the last return documents with the same columns as their input.

Usage: `spark-submit corpus_pipeline.py <input directory> <new output directory>`.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from hashmark.llm.checkpoints import written
from hashmark.llm.documents import quoted
from hashmark.llm.jaccard import JaccardJoin
from hashmark.llm.perplexity import classify_quality
from hashmark.llm.queries import read, training_sequences, trusted_documents
from hashmark.llm.rules import apply_rules
from hashmark.llm.substrings import remove_repeats
from hashmark.session import build_session


def drop_surprising(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by perplexity under a model trained on the trusted documents. Also drop rows with no ID or no words."""
    classified_df = classify_quality(docs, trusted_documents(spark, sf_dir))
    return docs.join(classified_df.filter("kept"), "doc_id", "left_semi").select(
        *map(quoted, docs.columns)
    )


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply row-level quality rules: drop text that is null, too short, too repetitive or atypical of its language."""
    nested_df = docs.select(
        "lang", "text", struct(*map(quoted, docs.columns)).alias("document")
    )
    return apply_rules(nested_df).filter("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar documents to one row per cluster, keeping the lowest ID. Texts with no words are singletons."""
    canonical_df = JaccardJoin(docs).classes().filter("kept")
    return (
        docs.join(canonical_df, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select(*map(quoted, docs.columns))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and recompute `n_chars`. Drop documents with no words left."""
    passthrough_cols = [
        name for name in docs.columns if name not in ("doc_id", "text", "n_chars")
    ]
    nested_df = docs.select(
        "doc_id",
        "text",
        struct("doc_id", *map(quoted, passthrough_cols)).alias("document"),
    )
    deduped_df = remove_repeats(nested_df, carry=["document"]).filter(
        col("n_removed") < col("n_words")
    )
    result_df = deduped_df.select(
        "document.*", "text", length("text").cast("long").alias("n_chars")
    )
    return result_df.select(*map(quoted, docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per sequence with its token IDs and document spans."""
    return training_sequences(docs)


STAGES = [
    ("quality_classifier", drop_surprising),
    ("quality_rules", drop_rule_breakers),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to the shared directory for the next stage to read."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args()
    with build_session("corpus-pipeline") as session:
        run(session, options.folder).write.parquet(options.output)
