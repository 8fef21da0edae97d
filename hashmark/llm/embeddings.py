"""Find near-duplicate vectors with random-hyperplane LSH and verify them with exact cosine similarity.

Two vectors at angle a fall on the same side of a random hyperplane with probability 1 - a / pi. Each hash table buckets
vectors by the sign bits of a few hyperplanes. The number of bits grows with the dataset to keep random collisions per
vector low, and the number of tables is chosen to meet the target recall.

Candidate generation shuffles a 32-byte sketch of additional sign bits instead of the full vector, and filters out random
collisions by Hamming distance. Only vectors with a candidate match are then shuffled for verification in tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    struct,
    when,
    xxhash64,
)

from hashmark.llm.arrays import (
    ArrowColumn,
    matrix_to_binary_array,
    flatten_lists,
    flatten_bytes,
    to_list_array,
    run_start_mask,
)
from hashmark.llm.checkpoints import written
from hashmark.llm.links import ExactDuplicates, SimilarityMeasure, Tiles
from hashmark.operators.relational import union_all

SKETCH_BITS = 256
MIN_SIGNS, MAX_SIGNS = 8, 32
VECTORS_PER_BUCKET = 4
# Search this many hash tables per pass, so shuffle disk usage doesn't grow with the total number of tables.
TABLES_PER_PASS = 21
# Buckets larger than this skip the sketch filter and are verified in full.
CROWDED_BUCKET_SIZE = 256
PROJECTIONS_PER_STEP = 1 << 21


@dataclass(frozen=True)
class SignTables:
    """An LSH index of `tables` hash tables with `signs` hyperplanes each, and a Hamming distance cutoff for sketches."""

    tables: int
    signs: int
    max_distance: int
    seed: int
    first_table: int = 0

    @classmethod
    def reaching(
        cls, target_recall: float, threshold: float, vectors: int, seed: int = 0
    ) -> "SignTables":
        """Size the index for the target recall at the threshold. Tables and sketch split the false-negative budget."""
        p_agree = 1 - math.acos(threshold) / math.pi
        miss_rate = (1 - target_recall) / 2
        num_bits = min(
            MAX_SIGNS, max(MIN_SIGNS, (vectors // VECTORS_PER_BUCKET).bit_length())
        )
        num_tables = math.ceil(math.log(miss_rate) / math.log1p(-(p_agree**num_bits)))
        distances = range(SKETCH_BITS)
        distance_pmf = (
            math.comb(SKETCH_BITS, k)
            * (1 - p_agree) ** k
            * p_agree ** (SKETCH_BITS - k)
            for k in distances
        )
        return cls(
            num_tables,
            num_bits,
            sum(cdf < 1 - miss_rate for cdf in accumulate(distance_pmf)),
            seed,
        )

    def in_passes(self) -> list["SignTables"]:
        """Split the tables into groups of up to `TABLES_PER_PASS`, each with its own hyperplanes."""
        starts = range(0, self.tables, TABLES_PER_PASS)
        return [
            replace(
                self,
                tables=min(TABLES_PER_PASS, self.tables - start),
                first_table=start,
            )
            for start in starts
        ]

    def hash(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each vector's sketch and its bucket per table. Each vector length has its own hyperplanes and buckets."""
        num_planes = SKETCH_BITS + self.tables * self.signs
        for batch in batches:
            for dimension, (rows, vectors) in _group_by_dimension(
                batch["payload"]
            ).items():
                rng = np.random.default_rng([self.seed, self.first_table, dimension])
                planes = rng.standard_normal((dimension, num_planes))
                table_ids = rng.integers(1 << 30, size=self.tables)
                for chunk in np.array_split(
                    np.arange(len(rows)),
                    math.ceil(len(rows) * num_planes / PROJECTIONS_PER_STEP),
                ):
                    sketches, sign_bits = np.split(
                        vectors[chunk] @ planes > 0, [SKETCH_BITS], axis=1
                    )
                    codes = sign_bits.reshape(len(chunk), self.tables, self.signs) @ (
                        1 << np.arange(self.signs)
                    )
                    buckets = to_list_array(
                        (table_ids << MAX_SIGNS | codes).ravel(),
                        np.arange(len(chunk) + 1) * self.tables,
                    )
                    columns = {
                        "item": batch["item"].take(rows[chunk]),
                        "size": np.full(len(chunk), dimension),
                    }
                    columns |= {
                        "sketch": matrix_to_binary_array(np.packbits(sketches, axis=1)),
                        "buckets": buckets,
                    }
                    yield pa.record_batch(columns)

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep rows whose sketch is within `max_distance` of another sketch in the same bucket.

        The input must be sorted by bucket. Oversized buckets and buckets at a batch boundary are kept in full.
        """
        for batch in filter(len, batches):
            run_ids = np.cumsum(run_start_mask(batch["bucket"].to_numpy()))
            sketches = (
                flatten_bytes(batch["sketch"])[0]
                .view(np.uint64)
                .reshape(len(batch), -1)
            )
            keep_mask = (
                (np.bincount(run_ids)[run_ids] > CROWDED_BUCKET_SIZE)
                | (run_ids == run_ids[0])
                | (run_ids == run_ids[-1])
            )
            rows, offset = np.flatnonzero(~keep_mask), 1
            while len(rows := rows[run_ids[rows + offset] == run_ids[rows]]):
                matches = rows[
                    np.bitwise_count(sketches[rows] ^ sketches[rows + offset]).sum(
                        axis=1
                    )
                    <= self.max_distance
                ]
                keep_mask[matches] = keep_mask[matches + offset] = True
                offset += 1
            yield batch.select(["item", "size", "bucket"]).filter(keep_mask)


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    target_recall: float = 0.9999,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose `embedding` vectors have a cosine similarity of at least `threshold`, in double precision.

    Returns one row per vector: `vec_id`, `n_links` to other vectors, `component_id` (the minimum ID in its connected
    component), and `kept` (true for the vector with that ID). Pairs below the threshold are never linked. Pairs at the
    threshold are found with probability `target_recall`, closer pairs with higher probability, and exact duplicates always.

    Null, empty and zero vectors are never linked, nor are vectors containing null or non-finite values. Vectors of
    different dimensions are not linked to each other. Rows with the same ID are deduplicated to one vector, chosen by
    hash. Rows with a null ID and extra columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < target_recall < 1):
        raise ValueError(
            "The threshold and the target recall must lie strictly between 0 and 1."
        )
    vector = col("embedding")
    vectors = embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long").alias("id"),
        when(
            _is_finite_nonzero(vector),
            struct(xxhash64(vector), xxhash64(lit(1), vector)),
        ).alias("fingerprint"),
        vector.alias("payload"),
    )
    duplicates = ExactDuplicates(vectors)
    payloads = written(duplicates.representatives(vectors), "vectors")
    index = SignTables.reaching(target_recall, threshold, payloads.count(), seed)
    candidates = union_all(
        _screen_bucket_members(payloads, tables) for tables in index.in_passes()
    )
    components = duplicates.classes(
        Tiles.of(candidates, payloads, cosine_measure(threshold)).links()
    )
    is_representative = col("vec_id") == col("component_id")
    return components.toDF("vec_id", "n_links", "component_id").withColumn(
        "kept", is_representative
    )


def cosine_measure(threshold: float) -> SimilarityMeasure:
    """Build the cosine measure. Angular distance is a metric, so `halfway` is the cosine of half the threshold angle."""
    return SimilarityMeasure(
        cosine_matrix,
        threshold,
        _mean_direction,
        "double",
        halfway=math.cos(math.acos(threshold) / 2),
    )


def cosine_matrix(left: ArrowColumn, right: ArrowColumn) -> np.ndarray:
    """Compute pairwise cosine similarities between `left` and `right`, with 0 where dimensions differ."""
    cosines = np.zeros((len(left), len(right)))
    left_groups = _group_by_dimension(left)
    right_groups = _group_by_dimension(right)
    for dimension in left_groups.keys() & right_groups.keys():
        (rows, a), (columns, b) = left_groups[dimension], right_groups[dimension]
        cosines[np.ix_(rows, columns)] = (
            a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        )
    return cosines


def _mean_direction(vectors: ArrowColumn) -> np.ndarray:
    """Return the mean of the L2-normalized vectors that have the most common dimension."""
    _, matrix = max(
        _group_by_dimension(vectors).values(), key=lambda group: len(group[0])
    )
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).mean(axis=0)


def _screen_bucket_members(vectors: DataFrame, tables: SignTables) -> DataFrame:
    hashed = vectors.mapInArrow(
        tables.hash, "item long, size long, sketch binary, buckets array<long>"
    )
    entries = hashed.select(
        "item", "size", "sketch", explode("buckets").alias("bucket")
    )
    sorted_entries = entries.repartitionByRange("bucket", "item").sortWithinPartitions(
        "bucket"
    )
    return written(
        sorted_entries.mapInArrow(tables.screen, "item long, size long, bucket long"),
        "members",
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _group_by_dimension(
    vectors: ArrowColumn,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to the row indices and the matrix of its vectors.

    Vectors are scaled by powers of two to avoid overflow and underflow when squaring.
    """
    values, offsets = flatten_lists(vectors)
    lengths, groups = np.diff(offsets), {}
    for dimension in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == dimension)
        matrix = values[offsets[rows, None] + np.arange(dimension)].astype(np.float64)
        groups[dimension] = rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
    return groups
