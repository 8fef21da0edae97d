"""Aggregate training data into the histograms used to grow boosted trees.

Two optimizations keep boosting cheap regardless of row count:

- Features are binned once, and rows with identical bins are aggregated into a cell with two class counts. Later passes
  scan only the cells, of which there are at most `bins ** feature_count`.
- Each pass aggregates statistics over the joint bins of several features rather than per feature. A joint histogram
  supports as many successive splits as it has features, so one pass grows three tree levels instead of one.
  These histograms take megabytes, so they stay on the executors and only the selected splits are collected.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import combinations
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if

from hashmark.operators.partials import sum_and_finalize
from hashmark.operators.relational import explode_records, build_struct
from hashmark.session import register_module_by_value
from hashmark.sources.folders import held
from hashmark.stats.distributions import compute_value_ranges

register_module_by_value(__name__)

# A leaf value, or [feature, threshold, left subtree, right subtree]. Values below the threshold go left.
Tree = float | list
# Maps the cells' ensemble predictions and class counts to the statistics to sum per bin.
StatisticsFn = Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]]

MAX_JOINT_FEATURES = 3
MAX_JOINT_BINS = 400_000
GRID_STEPS = 4096
# Stop refining a grid interval once it holds at most 1 / STEPS_PER_BIN of a bin's rows.
STEPS_PER_BIN = 4


def predict_tree(tree: Tree, features: Sequence[np.ndarray]) -> np.ndarray | float:
    """Return the leaf value for each row, given one array per feature."""
    if not isinstance(tree, list):
        return tree
    feature, threshold, left, right = tree
    return np.where(
        features[feature] < threshold,
        predict_tree(left, features),
        predict_tree(right, features),
    )


def predict_ensemble(
    trees: Sequence[Tree], features: Sequence[np.ndarray]
) -> np.ndarray:
    return sum(
        (predict_tree(tree, features) for tree in trees), np.zeros(len(features[0]))
    )


@dataclass(frozen=True)
class JointHistogram:
    """Statistics summed over the joint bins of feature subsets. Each cube has a statistic axis, then one per feature."""

    feature_count: int
    cubes: dict[tuple[int, ...], np.ndarray]

    def covers_all_features(self) -> bool:
        return (
            len({feature for subset in self.cubes for feature in subset})
            == self.feature_count
        )

    def per_feature(self) -> np.ndarray:
        """Return the marginal histograms, with shape (statistic, feature, bin)."""
        subset_by_feature = {
            feature: subset for subset in self.cubes for feature in subset
        }
        histograms = []
        for feature, subset in sorted(subset_by_feature.items()):
            other_axes = tuple(
                axis
                for axis, axis_feature in enumerate(subset, start=1)
                if axis_feature != feature
            )
            histograms.append(self.cubes[subset].sum(axis=other_axes))
        return np.stack(histograms, axis=1)

    def weighted(self, feature: int, factors: np.ndarray) -> "JointHistogram":
        """Scale the sums by a factor per (statistic, bin) of one feature. Cubes without that feature are dropped."""
        cubes = {}
        for subset, cube in self.cubes.items():
            if feature in subset:
                broadcast_shape = [
                    -1 if axis_feature == feature else 1 for axis_feature in subset
                ]
                cubes[subset] = cube * factors.reshape(len(factors), *broadcast_shape)
        return JointHistogram(self.feature_count, cubes)


@dataclass(frozen=True)
class BinnedDataset:
    """Binned training data. A feature's `thresholds[b - 1]` is the inclusive lower bound of its bin `b`."""

    table: DataFrame
    thresholds: list[list[float]]

    def class_counts(self) -> tuple[int, int]:
        """Return the positive and negative row counts."""
        return tuple(self.table.agg(F.sum("positives"), F.sum("negatives")).first())

    def learn(
        self,
        split_fn: Callable[[list[JointHistogram]], Any],
        trees: Sequence[Tree],
        statistics_fn: StatisticsFn,
        routing_tree: Tree = 0,
        group_count: int = 1,
    ) -> Any:
        """Build histograms of cell statistics for the current ensemble in one pass, and return `split_fn`'s result.

        Each leaf of `routing_tree` holds the index of the histogram its cells contribute to, or -1 to skip them.
        `split_fn` receives the histograms and runs on an executor.
        """
        feature_count = len(self.thresholds)
        bins = max(map(len, self.thresholds)) + 1
        subsets = _select_feature_subsets(
            feature_count, bins, MAX_JOINT_BINS // group_count
        )
        statistic_count = len(statistics_fn(*np.ones((3, 1))))

        def accumulate(sums: np.ndarray, columns: list[np.ndarray]) -> None:
            *binned_features, positives, negatives = columns
            statistics = np.array(
                statistics_fn(
                    predict_ensemble(trees, binned_features), positives, negatives
                )
            )
            group_ids = np.broadcast_to(
                predict_tree(routing_tree, binned_features), len(positives)
            )
            for group_id, cubes in enumerate(sums):
                cell_indices = np.flatnonzero(group_ids == group_id)
                for subset, cube in zip(subsets, cubes):
                    flat_indices = np.ravel_multi_index(
                        [binned_features[feature][cell_indices] for feature in subset],
                        cube.shape[1:],
                    )
                    for totals, statistic in zip(cube, statistics):
                        np.add.at(totals.ravel(), flat_indices, statistic[cell_indices])

        def finalize(sums_by_group: np.ndarray) -> Any:
            return split_fn(
                [
                    JointHistogram(feature_count, dict(zip(subsets, cubes)))
                    for cubes in sums_by_group
                ]
            )

        shape = (
            group_count,
            len(subsets),
            statistic_count,
            *(bins for _ in subsets[0]),
        )
        return sum_and_finalize(self.table, shape, accumulate, finalize)

    def on_raw_values(self, tree: Tree) -> Tree:
        """Convert a tree's split thresholds from bin indices to raw feature values."""
        if not isinstance(tree, list):
            return tree
        feature, split_bin, *children = tree
        return [
            feature,
            self.thresholds[feature][split_bin - 1],
            *map(self.on_raw_values, children),
        ]


@contextmanager
def binned_cells(
    dataset: DataFrame, features: str, label: str, bins: int
) -> Iterator[BinnedDataset]:
    """Bin a vector column by quantile and count the 0/1 labels for each combination of bins."""
    feature_array = vector_to_array(col(features))
    feature_cols = [
        f"value_{index}"
        for index in range(dataset.select(F.size(feature_array)).first()[0])
    ]
    feature_exprs = [
        feature_array[index].alias(name) for index, name in enumerate(feature_cols)
    ]
    features_df = dataset.select((col(label) == 1).alias("positive"), *feature_exprs)
    thresholds = compute_quantile_thresholds(features_df, feature_cols, bins)
    bucketizer = Bucketizer(
        splitsArray=[[-math.inf, *splits, math.inf] for splits in thresholds],
        inputCols=feature_cols,
        outputCols=[f"{name}_bin" for name in feature_cols],
    )
    cells_df = (
        bucketizer.transform(features_df)
        .groupBy(
            *[
                col(name).cast("smallint").alias(name)
                for name in bucketizer.getOutputCols()
            ]
        )
        .agg(
            count_if("positive").alias("positives"),
            count_if(~col("positive")).alias("negatives"),
        )
    )
    with held(cells_df) as persisted_df:
        yield BinnedDataset(persisted_df, thresholds)


def compute_quantile_thresholds(
    df: DataFrame, feature_cols: Sequence[str], bins: int
) -> list[list[float]]:
    """Return up to `bins - 1` approximate quantile thresholds per column, each midway between two observed values.

    Thresholds come from exact counts on a grid, so unlike a sketch or a sample they are independent of partitioning.
    Dense grid intervals are subdivided until none remain, so outliers cannot collapse the other values into one bin.
    """
    ranges = compute_value_ranges(df, feature_cols)
    edges = [_build_grid_edges(*ranges[name]) for name in feature_cols]
    while True:
        grids = _compute_grid_histograms(df, feature_cols, edges)
        max_interval_rows = grids[0].rows.sum() / (bins * STEPS_PER_BIN)
        dense_intervals = [
            grid[(grid.low < grid.high) & (grid.rows > max_interval_rows)]
            for grid in grids
        ]
        if not any(map(len, dense_intervals)):
            return [_select_quantile_thresholds(grid, bins) for grid in grids]
        refined_edges = (
            map(_build_grid_edges, intervals.low, intervals.high)
            for intervals in dense_intervals
        )
        edges = [
            np.unique(np.concatenate([grid.low, *new_edges]))
            for grid, new_edges in zip(grids, refined_edges)
        ]


def _build_grid_edges(low: float, high: float) -> np.ndarray:
    fractions = np.linspace(0, 1, GRID_STEPS + 1)
    return np.unique(low * (1 - fractions) + high * fractions)


def _compute_grid_histograms(
    df: DataFrame, feature_cols: Sequence[str], edges: list[np.ndarray]
) -> list[pd.DataFrame]:
    """Return each column's non-empty grid intervals in order, with their count (`rows`), min (`low`) and max (`high`)."""

    def assign_interval(name: str, column_edges: np.ndarray) -> Column:
        return arrow_udf(
            lambda values: pa.array(np.searchsorted(column_edges, values, "right")),
            "long",
        )(name)

    records = (
        build_struct(feature=i, step=assign_interval(name, edges[i]), value=col(name))
        for i, name in enumerate(feature_cols)
    )
    grid_df = (
        df.select(explode_records(records))
        .groupBy("feature", "step")
        .agg(
            count("*").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    return [
        intervals
        for _, intervals in grid_df.toArrow()
        .to_pandas()
        .sort_values("step")
        .groupby("feature")
    ]


def _select_quantile_thresholds(grid: pd.DataFrame, bins: int) -> list[float]:
    low = grid.low.to_numpy()
    high = grid.high.to_numpy()
    cumulative_counts = grid.rows.cumsum().to_numpy()
    thresholds = (high[:-1] + low[1:]) / 2 if len(grid) > 1 else low
    if len(thresholds) >= bins:
        thresholds = thresholds.take(
            np.searchsorted(
                cumulative_counts, np.arange(1, bins) / bins * cumulative_counts[-1]
            ),
            mode="clip",
        )
    return np.unique(thresholds).tolist()


def _select_feature_subsets(
    feature_count: int, bins: int, max_joint_bins: int
) -> list[tuple[int, ...]]:
    """Return all feature subsets of the largest size that fits `max_joint_bins`, falling back to single features."""
    sizes = range(2, min(feature_count, MAX_JOINT_FEATURES) + 1)
    size = max(
        (
            size
            for size in sizes
            if math.comb(feature_count, size) * bins**size <= max_joint_bins
        ),
        default=1,
    )
    return list(combinations(range(feature_count), size))
