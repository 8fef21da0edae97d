"""Self-join documents on the Jaccard similarity of their word shingles, using a MinHash LSH forest.

Each tree labels a document with a few MinHash values. The sorted labels form a prefix trie: a node is a run of adjacent
labels, and a document's longest prefix match is always with an adjacent label. Documents with similarity s share a
prefix of d values with probability s^d. The search starts with full labels and verifies the candidates exactly. While
the expected recall at the lowest similarity found is below the target, it retries with shorter prefixes. A corpus whose
duplicates are all very similar therefore avoids the cost of short prefixes.

Texts are scanned twice and never shuffled. Only the labels and the shingle hashes of candidate documents are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, substring, xxhash64

from hashmark.llm.arrays import (
    ArrowColumn,
    matrix_to_binary_array,
    lengths_to_offsets,
    flatten_lists,
    flatten_bytes,
    to_list_array,
    offsets_to_row_indices,
    mix64,
    run_start_mask,
    chunk_ranges,
)
from hashmark.llm.checkpoints import written
from hashmark.llm.documents import select_documents
from hashmark.llm.links import ExactDuplicates, SimilarityMeasure, Tiles
from hashmark.llm.summaries import BloomFilter
from hashmark.llm.words import Words, iter_chunks, window_hashes

LABEL_TYPE = np.dtype(np.uint16)
MAX_CACHED_SHINGLES = 1 << 16
MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest of `trees` prefix tries, each with labels of `depth` MinHash values."""

    trees: int = 32
    depth: int = 8
    target_recall: float = 0.9999
    seed: int = 0

    def recall(self, similarity: float, prefix_len: int) -> float:
        """Return the probability that two documents share a prefix of this length in at least one tree."""
        return 1 - (1 - similarity**prefix_len) ** self.trees

    def prefix_for(self, similarity: float) -> int:
        """Return the longest prefix length that meets the target recall at this similarity."""
        for prefix_len in range(self.depth, 0, -1):
            if self.recall(similarity, prefix_len) >= self.target_recall:
                return prefix_len
        raise ValueError(
            f"{self.trees} trees can't reach a recall of {self.target_recall} at similarity {similarity}."
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature row per set, concatenating the labels of all trees. Sets must be non-empty."""
        hash_params = (
            np.random.PCG64(self.seed)
            .random_raw((self.trees * self.depth, 2))
            .astype(np.uint32)
        )
        minhashes = np.empty((len(hash_params), len(offsets) - 1), np.uint32)
        for start, stop in chunk_ranges(np.diff(offsets), MAX_CACHED_SHINGLES):
            values = shingles[offsets[start] : offsets[stop]].astype(np.uint32)
            permuted = np.empty_like(values)
            set_starts = offsets[start:stop] - offsets[start]
            for row, (multiplier, increment) in zip(
                minhashes, hash_params | np.uint32(1), strict=True
            ):
                np.add(
                    np.multiply(values, multiplier, out=permuted),
                    increment,
                    out=permuted,
                )
                row[start:stop] = np.minimum.reduceat(permuted, set_starts)
        return minhashes.T.astype(LABEL_TYPE, order="C")


class JaccardJoin:
    """Link document pairs whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Shingles are compared by 64-bit hash. Similarities are exact and the threshold is inclusive. A text shorter than
    `shingle_words` is a single shingle, and a null or empty text is never linked. Long texts are not truncated. Rows
    with the same ID are deduplicated to one document, whose text is chosen by hash. Rows with a null ID and extra
    columns are ignored.

    No caps are applied. Links within the core of a large group are counted in linear time, and the rest in tiles; see
    `hashmark.llm.links`.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        shingle_words: int = 5,
        forest: LSHForest = LSHForest(),
    ):
        texts = select_documents(docs)
        compute_signatures = partial(
            _compute_signatures, shingle_words=shingle_words, forest=forest
        )
        signatures = texts.mapInArrow(
            compute_signatures,
            "id long, fingerprint binary, size long, signature binary",
        )
        signatures = written(signatures, "signatures")
        self._copies = ExactDuplicates(signatures)
        leaves = _find_prefix_matches(
            self._copies.representatives(signatures),
            forest,
            forest.prefix_for(threshold),
        )

        extract_shingles = partial(
            _extract_candidate_shingles,
            shingle_words=shingle_words,
            wanted=BloomFilter(leaves, "item"),
        )
        candidate_shingles = texts.mapInArrow(
            extract_shingles, "id long, fingerprint binary, payload array<long>"
        )
        payloads = written(self._copies.representatives(candidate_shingles), "shingles")

        self.prefixes: list[int] = []
        prefix_len = forest.depth
        while not self.prefixes or prefix_len < self.prefixes[-1]:
            self.prefixes.append(prefix_len)
            bucket = xxhash64(
                "tree", substring("label", 1, prefix_len * LABEL_TYPE.itemsize)
            ).alias("bucket")
            candidates = leaves.filter(col("matched") >= prefix_len).select(
                "item", "size", bucket
            )
            self._tiles = Tiles.of(candidates, payloads, jaccard_measure(threshold))
            self._links = self._tiles.links()
            prefix_len = forest.prefix_for(
                self._links.agg(F.min("weakest")).first()[0] or threshold
            )

    def classes(self) -> DataFrame:
        """Return each `doc_id` with its `class_id`, `n_links` and `kept` flag.

        `class_id` is the minimum ID in the connected component, and `kept` is true for the document with that ID.
        """
        components = self._copies.classes(self._links).withColumnRenamed("id", "doc_id")
        return components.select(
            "doc_id",
            "class_id",
            "n_links",
            (col("doc_id") == col("class_id")).alias("kept"),
        )

    def pairs(self) -> DataFrame:
        """Return all links between distinct shingle sets, each keyed by its minimum ID: `doc_id`, `other_id`, `jaccard`."""
        return self._tiles.pairs().toDF("doc_id", "other_id", "jaccard")


def shingle_sets(
    texts: ArrowColumn, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array and its offsets."""
    words = Words(texts)
    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_words), 0)
    offsets = lengths_to_offsets(counts)
    shifts = words.bounds[:-1] + shingle_words * np.arange(len(counts)) - offsets[:-1]
    shingles = window_hashes(
        padded, np.arange(offsets[-1]) + np.repeat(shifts, counts), shingle_words
    )
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def jaccard_measure(threshold: float) -> SimilarityMeasure:
    """Build the Jaccard measure. Jaccard distance is a metric, so `halfway` is the midpoint of the threshold and 1."""
    return SimilarityMeasure(
        jaccard_matrix,
        threshold,
        _majority_shingles,
        "long",
        halfway=(1 + threshold) / 2,
    )


def jaccard_matrix(left: ArrowColumn, right: ArrowColumn) -> np.ndarray:
    """Compute pairwise Jaccard similarities of `left` and `right` by multiplying indicator matrices of shared shingles."""
    (left_values, left_offsets), (right_values, right_offsets) = flatten_lists(
        left
    ), flatten_lists(right)
    rows = np.concatenate(
        [
            offsets_to_row_indices(left_offsets),
            len(left) + offsets_to_row_indices(right_offsets),
        ]
    )
    distinct, shingle_ids = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    in_left, in_right = (
        np.bincount(ids, minlength=len(distinct)) > 0
        for ids in np.split(shingle_ids, [len(left_values)])
    )
    in_both = in_left & in_right
    rows = rows[in_both[shingle_ids]]
    columns = lengths_to_offsets(in_both)[shingle_ids[in_both[shingle_ids]]]

    intersections = np.zeros((len(left), len(right)))
    num_sets = len(left) + len(right)
    num_shared = int(in_both.sum())
    block_width = max(1, min(num_shared, MAX_MATRIX_CELLS // num_sets))
    for start in range(0, num_shared, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        indicators = np.zeros((num_sets, block_width), np.float32)
        indicators[rows[in_block], columns[in_block] - start] = 1
        intersections += indicators[: len(left)] @ indicators[len(left) :].T
    return intersections / (
        np.add.outer(np.diff(left_offsets), np.diff(right_offsets)) - intersections
    )


def _majority_shingles(sets: ArrowColumn) -> np.ndarray:
    """Return the shingles in more than half of the sets. For copies with scattered edits, this recovers the original."""
    shingles, counts = np.unique(flatten_lists(sets)[0], return_counts=True)
    return shingles[2 * counts > len(sets)]


def _fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Compute a 128-bit fingerprint per set, or null for an empty set. Equal sets have equal fingerprints."""
    prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
    prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(shingles), np.cumsum(
        mix64(shingles)
    )
    sums = matrix_to_binary_array(np.diff(prefix_sums[offsets], axis=0))
    return sums.take(pa.array(np.arange(len(sums)), mask=np.diff(offsets) == 0))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles, offsets = shingle_sets(chunk["text"], shingle_words)
        sizes = np.diff(offsets)
        signatures = matrix_to_binary_array(
            forest.signatures(shingles, np.unique(offsets))
        )
        signatures = signatures.take(
            pa.array(lengths_to_offsets(sizes > 0)[:-1], mask=sizes == 0)
        )
        columns = [chunk["doc_id"], _fingerprints(shingles, offsets), sizes, signatures]
        yield pa.record_batch(columns, ["id", "fingerprint", "size", "signature"])


def _extract_candidate_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int, wanted: BloomFilter
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(
        batch.filter(wanted.passes(batch["doc_id"].to_numpy())) for batch in batches
    ):
        shingles, offsets = shingle_sets(chunk["text"], shingle_words)
        columns = [
            chunk["doc_id"],
            _fingerprints(shingles, offsets),
            to_list_array(shingles.view(np.int64), offsets),
        ]
        yield pa.record_batch(columns, ["id", "fingerprint", "payload"])


def _find_prefix_matches(
    signatures: DataFrame, forest: LSHForest, min_prefix_len: int
) -> DataFrame:
    """Sort the labels into tries and keep the leaves whose longest `matched` prefix is at least `min_prefix_len`.

    Using `item` as the last range partitioning key lets a skewed node span partitions. The first and last leaves of a
    batch can't be compared with both neighbours, so they are treated as full matches.
    """

    def filter_by_prefix_length(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = (
                flatten_bytes(batch["label"])[0]
                .view(LABEL_TYPE)
                .reshape(-1, forest.depth)
            )
            prefix_lengths = np.full(len(batch) + 1, forest.depth)
            prefix_lengths[1:-1] = np.logical_and.accumulate(
                labels[1:] == labels[:-1], axis=1
            ).sum(axis=1)
            longest_match = np.maximum(prefix_lengths[:-1], prefix_lengths[1:])
            yield batch.append_column("matched", pa.array(longest_match)).filter(
                longest_match >= min_prefix_len
            )

    label_bytes = forest.depth * LABEL_TYPE.itemsize
    labels = array(
        *[
            substring("signature", tree * label_bytes + 1, label_bytes)
            for tree in range(forest.trees)
        ]
    )
    leaves = signatures.select(
        "item", "size", posexplode(labels).alias("tree", "label")
    )
    tries = leaves.repartitionByRange("tree", "label", "item").sortWithinPartitions(
        "tree", "label"
    )
    return written(
        tries.mapInArrow(
            filter_by_prefix_length,
            "item long, size long, tree int, label binary, matched long",
        ),
        "leaves",
    )
