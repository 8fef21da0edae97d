"""K-means clustering that is independent of partitioning, unlike MLlib's random initialization."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, lit, xxhash64

from hashmark.ml.splits import SEED
from hashmark.operators.partials import reduce_to_array
from hashmark.session import register_module_by_value

register_module_by_value(__name__)

NUM_INITIALIZATIONS = 8
MAX_ITERATIONS = 50
# Stop iterating once the relative decrease in the sum of squared distances falls below this value.
CONVERGENCE_TOLERANCE = 1e-4


def assign_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    num_clusters: int,
    seed: int = SEED,
    init_sample_size: int = 5000,
) -> Column:
    """Return a column of zero-based cluster IDs. The cluster count is capped at the number of distinct points.

    Centroids are initialized from the `init_sample_size` distinct points with the lowest hashes, then refined by
    running Lloyd's algorithm over all rows.
    """
    sample_df = (
        df.groupBy(*feature_cols)
        .count()
        .orderBy(xxhash64(lit(seed), *feature_cols))
        .limit(init_sample_size)
    )
    *coordinates, counts = (column.to_numpy() for column in sample_df.toArrow().columns)
    if not len(counts):
        return lit(0)
    sample = np.column_stack(coordinates)
    rng = np.random.default_rng(seed)

    def aggregate_sample(centroids: np.ndarray) -> np.ndarray:
        return _cluster_sums(sample, counts, centroids)

    def aggregate_all_rows(centroids: np.ndarray) -> np.ndarray:
        def accumulate(sums: np.ndarray, batch: list[np.ndarray]) -> None:
            sums += _cluster_sums(
                np.column_stack(batch), np.ones(len(batch[0])), centroids
            )

        return reduce_to_array(
            df.select(*feature_cols),
            (len(centroids), len(feature_cols) + 2),
            accumulate,
        )

    init_runs = [
        _run_lloyd_iterations(
            _init_kmeans_plus_plus(sample, counts, num_clusters, rng), aggregate_sample
        )
        for _ in range(NUM_INITIALIZATIONS)
    ]
    _, centroids = _run_lloyd_iterations(
        min(init_runs, key=lambda run: run[0])[1], aggregate_all_rows
    )

    @arrow_udf("int")
    def predict_cluster(points: pa.Array) -> pa.Array:
        matrix = points.flatten().to_numpy().reshape(len(points), -1)
        return pa.array(
            _squared_distances(matrix, centroids).argmin(axis=1), pa.int32()
        )

    return predict_cluster(array(*feature_cols))


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centroids weighted by squared distance to the nearest existing one (Arthur and Vassilvitskii, 2007)."""
    centroids, sampling_weights = points[:0], weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centroids).min(axis=1)
    return centroids


def _cluster_sums(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the weighted count, squared distance sum and coordinate sums of the points nearest to each centroid."""
    distances = _squared_distances(points, centroids)
    membership = np.eye(len(centroids))[distances.argmin(axis=1)].T * weights
    return membership @ np.column_stack(
        [np.ones(len(points)), distances.min(axis=1), points]
    )


def _run_lloyd_iterations(
    centroids: np.ndarray, aggregate_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm until convergence or `MAX_ITERATIONS`, and return the cost and centroids."""
    cost = np.inf
    for _ in range(MAX_ITERATIONS):
        sizes, cluster_costs, coordinate_sums = np.hsplit(
            aggregate_fn(centroids), [1, 2]
        )
        centroids = np.where(
            sizes > 0, coordinate_sums / np.maximum(sizes, 1), centroids
        )
        cost, previous_cost = cluster_costs.sum(), cost
        if cost >= previous_cost * (1 - CONVERGENCE_TOLERANCE):
            break
    return cost, centroids
