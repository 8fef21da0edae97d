"""Level-wise training of Gini decision trees, using only sum, min and max aggregates over each node's rows.

The aggregates can come from in-memory rows or from passes over a table, and each node's random seed is derived from
its path. The resulting tree is therefore the same whether its nodes are built locally or on the cluster.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from hashmark.session import register_module_by_value
from hashmark.stats.draws import splitmix64

register_module_by_value(__name__)

# Each node divides its own range of each feature into this many bins, so thresholds get finer with depth.
NUM_SPLIT_BINS = 16
# Features whose range is within this tolerance are treated as constant.
MIN_FEATURE_RANGE = 1e-9
LEAF = -1

# A batch of rows at one tree level: (node positions within the level, features, class weights).
LevelRows = tuple[np.ndarray, np.ndarray, np.ndarray]
UpdateFn = Callable[[np.ndarray, LevelRows], None]
# Aggregates all rows at a level into an array of the given shape using `update`, combining by "sum" or "max".
ReduceFn = Callable[["Nodes", np.ndarray, tuple[int, ...], UpdateFn, str], np.ndarray]


@dataclass
class Nodes:
    """Trees as parallel arrays. A row goes to `child` if its `feature` is below `threshold`, else to `child + 1`."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray

    def descend(self, node_ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the leaf that each row reaches, starting from its node in `node_ids`."""
        node_ids, active = node_ids.copy(), np.arange(len(node_ids))
        while len(active := active[self.feature[node_ids[active]] != LEAF]):
            current = node_ids[active]
            node_ids[active] = self.child[current] + (
                features[active, self.feature[current]] >= self.threshold[current]
            )
        return node_ids


@dataclass(frozen=True)
class TreeBuildState:
    """Tree nodes with their random seeds (`key`), class `weights` and a mask of deferred leaves (`put_off`)."""

    nodes: Nodes
    key: np.ndarray
    weights: np.ndarray
    put_off: np.ndarray

    def shares(self) -> np.ndarray:
        """Return the weighted fraction of class 1 in each node."""
        return self.weights[:, 1] / np.maximum(self.weights.sum(axis=1), 1)


@dataclass(frozen=True)
class TreeBuilder:
    """Splits nodes until they are pure or have no valid split.

    Each node uses the best split among up to `tried` features, sampled randomly from those with a valid split.
    """

    feature_count: int
    tried: int
    min_leaf: int

    def grow(
        self, seeds: np.ndarray, reduce: ReduceFn, max_deferred_weight: int = 0
    ) -> TreeBuildState:
        """Grow one tree per seed, deferring impure children of weight at most `max_deferred_weight` to the caller."""
        nodes = Nodes(
            np.full(len(seeds), LEAF), np.zeros(len(seeds)), np.zeros(len(seeds), int)
        )
        weights = np.zeros((len(seeds), 2))
        deferred = np.zeros(len(seeds), bool)
        level = np.arange(len(seeds))
        while len(level):
            thresholds, histograms = self._histograms(nodes, level, reduce)
            weights[level] = histograms[:, 0].sum(axis=1)
            splittable, feature, bin_index, left_weights = self._best_cuts(
                seeds[level], histograms
            )
            parents = level[splittable]
            first_child = len(seeds)
            nodes.feature[parents], nodes.threshold[parents] = (
                feature,
                thresholds[splittable, feature, bin_index],
            )
            nodes.child[parents] = first_child + 2 * np.arange(len(parents))

            child_weights = np.stack(
                [left_weights, weights[parents] - left_weights], axis=1
            ).reshape(-1, 2)
            is_impure = child_weights.min(axis=1) > 0
            is_small = child_weights.sum(axis=1) <= max_deferred_weight
            seeds = np.append(seeds, splitmix64(seeds[parents, None], np.arange(2)))
            weights = np.vstack([weights, child_weights])
            deferred = np.append(deferred, is_impure & is_small)
            nodes = Nodes(
                *(
                    np.append(array, np.full(len(child_weights), LEAF))
                    for array in vars(nodes).values()
                )
            )
            level = first_child + np.flatnonzero(is_impure & ~is_small)
        return TreeBuildState(nodes, seeds, weights, deferred)

    def grow_in_memory(
        self, seed: np.ndarray, features: np.ndarray, weights: np.ndarray
    ) -> TreeBuildState:
        """Fully grow a single tree from in-memory rows."""
        node_ids = np.zeros(len(features), int)

        def reduce(
            nodes: Nodes,
            level: np.ndarray,
            shape: tuple[int, ...],
            update: UpdateFn,
            combine: str,
        ) -> np.ndarray:
            node_ids[:] = nodes.descend(node_ids, features)
            result = np.full(shape, -np.inf if combine == "max" else 0.0)
            update(result, filter_rows_at_level(level, node_ids, features, weights))
            return result

        return self.grow(seed, reduce)

    def _histograms(
        self, nodes: Nodes, level: np.ndarray, reduce: ReduceFn
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return thresholds shaped (node, feature, split) and weight histograms shaped (node, feature, bin, class)."""
        num_features = self.feature_count

        def iter_features(rows: LevelRows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            return (
                (rows[0] * num_features + feature, rows[1][:, feature])
                for feature in range(num_features)
            )

        def update_bounds(bounds: np.ndarray, rows: LevelRows) -> None:
            for indices, values in iter_features(rows):
                np.maximum.at(bounds[0].ravel(), indices, -values)
                np.maximum.at(bounds[1].ravel(), indices, values)

        negated_low, high = reduce(
            nodes, level, (2, len(level), num_features, 1), update_bounds, "max"
        )
        non_constant = high + negated_low > MIN_FEATURE_RANGE
        fractions = np.arange(1, NUM_SPLIT_BINS) / NUM_SPLIT_BINS
        low, high = np.where(non_constant, [-negated_low, high], np.inf)
        thresholds = np.maximum(
            low * (1 - fractions) + high * fractions, np.nextafter(low, np.inf)
        )

        def update_histograms(histograms: np.ndarray, rows: LevelRows) -> None:
            for indices, values in iter_features(rows):
                bins = (
                    values[:, None]
                    >= thresholds.reshape(-1, NUM_SPLIT_BINS - 1)[indices]
                ).sum(axis=1)
                for label in (0, 1):
                    np.add.at(
                        histograms.ravel(),
                        (indices * NUM_SPLIT_BINS + bins) * 2 + label,
                        rows[2][:, label],
                    )

        return thresholds, reduce(
            nodes,
            level,
            (len(level), num_features, NUM_SPLIT_BINS, 2),
            update_histograms,
            "sum",
        )

    def _best_cuts(
        self, seeds: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the position, best feature, bin index and left-child class weights of each splittable node."""
        left_weights = histograms.cumsum(axis=2)[:, :, :-1]
        child_weights = np.array(
            [left_weights, histograms.sum(axis=2, keepdims=True) - left_weights]
        )
        child_sizes = child_weights.sum(axis=4)
        is_valid = child_sizes.min(axis=0) >= self.min_leaf
        random_keys = splitmix64(
            seeds[:, None], 2 + np.arange(self.feature_count)
        ) >> np.uint64(1)
        feature_rank = (
            np.where(is_valid.any(axis=2), random_keys, np.uint64(1 << 63))
            .argsort(axis=1)
            .argsort(axis=1)
        )
        purity = ((child_weights**2).sum(axis=4) / np.maximum(child_sizes, 1)).sum(
            axis=0
        )
        purity = np.where(
            is_valid & (feature_rank < self.tried)[:, :, None], purity, 0
        ).reshape(len(seeds), -1)
        splittable = np.flatnonzero(purity.any(axis=1))
        feature, bin_index = np.divmod(
            purity[splittable].argmax(axis=1), NUM_SPLIT_BINS - 1
        )
        return (
            splittable,
            feature,
            bin_index,
            left_weights[splittable, feature, bin_index],
        )


def filter_rows_at_level(
    level: np.ndarray, node_ids: np.ndarray, features: np.ndarray, weights: np.ndarray
) -> LevelRows:
    """Return the rows whose node is in `level`, which must be sorted in ascending order."""
    positions = np.searchsorted(level, node_ids)
    in_level = level.take(positions, mode="clip") == node_ids
    return positions[in_level], features[in_level], weights[in_level]
