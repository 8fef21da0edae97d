"""Poisson bootstrap that aggregates many resamples in one pass without materialising them.

For all but tiny tables, sampling with replacement is equivalent to weighting each row by a Poisson(1) count.
Duplicate points are grouped first and share one Poisson(copies) weight. Weights are seeded from each point's
values, so they are deterministic across passes, task retries and partitionings.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, shiftrightunsigned, xxhash64

from hashmark.operators.partials import reduce_to_array
from hashmark.session import register_module_by_value
from hashmark.sources.folders import held
from hashmark.stats.draws import splitmix64, sample_poisson

register_module_by_value(__name__)

# Maps a series index and its x and y column vectors to terms, each per point or per (point, sample).
TermsFn = Callable[[int, np.ndarray, np.ndarray], list[np.ndarray]]

POINTS_PER_CHUNK = 64
DRAWS_PER_TASK = 100_000_000


@dataclass(frozen=True)
class BootstrapSamples:
    """Bootstrap samples of indexed series of (x, y) points. Sample 0 is the original data; the rest are resamples."""

    points: DataFrame
    series_count: int
    sample_count: int

    def sums(self, terms_fn: TermsFn, term_count: int) -> np.ndarray:
        """Return the weighted sum of each term over each sample's points, with shape (term, series, sample)."""

        def update_sums(acc: np.ndarray, batch: list[np.ndarray]) -> None:
            for series, x, y, weights in _iter_weighted_chunks(batch, acc.shape[-1]):
                acc[:, series] += [
                    (weights * term).sum(axis=0) for term in terms_fn(series, x, y)
                ]

        return reduce_to_array(
            self.points, (term_count, self.series_count, self.sample_count), update_sums
        )

    def maxima(self, terms_fn: TermsFn, term_count: int) -> np.ndarray:
        """Return the maximum of each term over each sample's points, with shape (term, series, sample)."""

        def update_maxima(acc: np.ndarray, batch: list[np.ndarray]) -> None:
            for series, x, y, weights in _iter_weighted_chunks(batch, acc.shape[-1]):
                chunk_maxima = [
                    np.where(weights > 0, term, -np.inf).max(axis=0)
                    for term in terms_fn(series, x, y)
                ]
                acc[:, series] = np.maximum(acc[:, series], chunk_maxima)

        return reduce_to_array(
            self.points,
            (term_count, self.series_count, self.sample_count),
            update_maxima,
            "max",
        )


@contextmanager
def resampled(
    observations: DataFrame, series_count: int, resamples: int, seed: int
) -> Iterator[BootstrapSamples]:
    """Prepare (series, x, y) rows for repeated aggregation over each series and its bootstrap resamples."""
    points_df = observations.groupBy("series", "x", "y").agg(count("*").alias("copies"))
    seeded_df = points_df.withColumn(
        "seed", shiftrightunsigned(xxhash64(lit(seed), "series", "x", "y"), 1)
    )
    if resamples:
        # Resampling is CPU-heavy relative to row size, so Spark's size-based partitioning would create too few tasks.
        parallelism = observations.sparkSession.sparkContext.defaultParallelism
        seeded_df = seeded_df.repartition(
            max(parallelism, points_df.count() * resamples // DRAWS_PER_TASK), "seed"
        )
    with held(seeded_df) as persisted_df:
        yield BootstrapSamples(persisted_df, series_count, resamples + 1)


def _iter_weighted_chunks(
    batch: list[np.ndarray], sample_count: int
) -> Iterator[tuple]:
    """Yield (series, x, y, weights) in small single-series chunks. The weights have shape (point, sample)."""
    series, x, y, copies, seeds = batch
    for series_id in np.unique(series):
        indices = np.flatnonzero(series == series_id)
        for chunk in np.split(
            indices, range(POINTS_PER_CHUNK, len(indices), POINTS_PER_CHUNK)
        ):
            weights = np.repeat(copies[chunk, None].astype(float), sample_count, axis=1)
            for mean in np.unique(copies[chunk]).tolist() if sample_count > 1 else ():
                mask = copies[chunk] == mean
                weights[mask, 1:] = sample_poisson(
                    splitmix64(seeds[chunk[mask], None], np.arange(1, sample_count)),
                    mean,
                )
            yield series_id, x[chunk, None], y[chunk, None], weights
