"""Predefined queries that each run one operator, with production settings, on full tables in a folder."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    inline,
    sha2,
    size,
    substring,
    transform,
)

from hashmark.llm import bpe
from hashmark.llm.chat import format_conversations
from hashmark.llm.cross_entropy import cross_entropy_difference
from hashmark.llm.embeddings import near_duplicate_vectors
from hashmark.llm.jaccard import JaccardJoin
from hashmark.llm.packing import TOKEN_TYPE, pack_documents
from hashmark.llm.perplexity import classify_quality
from hashmark.llm.rules import apply_rules
from hashmark.llm.substrings import remove_repeats
from hashmark.llm.words import split_words
from hashmark.sources.tables import read_table

PACKING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 1


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the table `<folder>/<name>.parquet`."""
    return read_table(spark, folder, name, all_columns=True)


def vocabulary_file(name: str, tokenizer_folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], name)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not labelled toxic."""
    labels = read(spark, folder, "labels")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def training_sequences(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    vocabulary = bpe.Vocabulary.from_json(
        vocabulary_file(PACKING_VOCABULARY, tokenizer_folder)
    )
    return pack_documents(docs, vocabulary, END_OF_DOCUMENT)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document piece's location in the training sequences, with a checksum of the token ids stored there."""

    def with_checksum(piece: Column) -> Column:
        start_byte = piece["offset"] * TOKEN_TYPE.itemsize + 1
        n_bytes = piece["length"] * TOKEN_TYPE.itemsize
        return piece.withField(
            "ids_crc32", crc32(substring("tokens", start_byte, n_bytes))
        )

    sequences = training_sequences(read(spark, folder, "documents"), tokenizer_folder)
    pieces = sequences.select("sequence_id", inline(transform("pieces", with_checksum)))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_ranks(
        vocabulary_file(MULTILINGUAL_RANKS, tokenizer_folder)
    )
    return bpe.round_trip(
        read(spark, folder, "documents").select("doc_id", "text"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(concat(col("text").cast("binary"), "pending"), 256).alias(
            "decoded_sha256"
        ),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word windows, and return each document's removed word count and a digest of its remaining words."""
    deduplicated = remove_repeats(read(spark, folder, "documents"))
    remaining_digest = sha2(array_join(split_words(col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", remaining_digest.alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition counts, distances from its language's reference, and whether it is kept."""
    return apply_rules(
        read(spark, folder, "documents").select("doc_id", "lang", "text")
    ).drop("lang", "text")


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents in its language, and whether it is kept."""
    return classify_quality(
        read(spark, folder, "documents"), trusted_documents(spark, folder)
    )


def conversation_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference; lower means closer to the logged conversations, relative to the corpus."""
    return cross_entropy_difference(
        read(spark, folder, "documents"), read(spark, folder, "conversations")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin(read(spark, folder, "documents")).classes()


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's connected component and link count, at a cosine similarity threshold of 0.9."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))


def maximal_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations as training text, dropping any that is a prefix of a longer one."""
    return format_conversations(read(spark, folder, "conversations"))
