"""Boosted tree classifiers, implemented as ML pipeline stages.

Based on Friedman, Hastie and Tibshirani (2000), Friedman (2001), and Chen and Guestrin (2016). Histogram aggregation
and split selection run on the executors; only the trees are collected to the driver. The training DataFrame is the
same in every iteration, so its lineage never grows.
"""

import json
import math
from abc import abstractmethod
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, exp

from hashmark.conventions import TOLERANCE
from hashmark.ml.histograms import (
    BinnedDataset,
    JointHistogram,
    Tree,
    binned_cells,
    predict_ensemble,
)
from hashmark.session import register_module_by_value

register_module_by_value(__name__)

# Indices of the statistics returned by `_log_loss_statistics`.
_RESIDUAL, _CURVATURE, _ROWS = range(3)


class BoostedTreesModel(
    Model,
    HasFeaturesCol,
    HasProbabilityCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """A tree ensemble whose predictions sum to the log odds of class 1."""

    ensemble = Param(
        Params._dummy(), "ensemble", "the trees, as JSON", TypeConverters.toString
    )

    @property
    def trees(self) -> list[Tree]:
        return json.loads(self.getOrDefault(self.ensemble))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.trees

        @arrow_udf("double")
        def predict_log_odds(vectors: pa.Array) -> pa.Array:
            return pa.array(
                predict_ensemble(
                    trees, vectors.flatten().to_numpy().reshape(len(vectors), -1).T
                )
            )

        probability = col("_chance")
        output_cols = {
            self.getProbabilityCol(): array_to_vector(
                array(1 - probability, probability)
            ),
            self.getPredictionCol(): (probability > 0.5).cast("double"),
        }
        margin = predict_log_odds(vector_to_array(col(self.getFeaturesCol())))
        return (
            dataset.withColumn("_chance", 1 / (1 + exp(-margin)))
            .withColumns(output_cols)
            .drop("_chance")
        )


class _Booster(Estimator, HasFeaturesCol, HasLabelCol):
    def __init__(self, bins: int):
        super().__init__()
        self.bins = bins

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        with binned_cells(
            dataset, self.getFeaturesCol(), self.getLabelCol(), self.bins
        ) as binned_data:
            trees = [
                binned_data.on_raw_values(tree) for tree in self._boost(binned_data)
            ]
        return BoostedTreesModel()._set(
            featuresCol=self.getFeaturesCol(), ensemble=json.dumps(trees)
        )

    @abstractmethod
    def _boost(self, binned_data: BinnedDataset) -> list[Tree]:
        """Fit trees that split on bin indices and whose predictions sum to log odds."""


class AdaBoost(_Booster):
    """Real AdaBoost with decision stumps selected by Gini impurity. Stops early only on a perfect fit.

    The model outputs the mean vote rather than the sum. The mean is not calibrated, but unlike the sum it never
    saturates at a probability of 0 or 1, which would lose the ranking of the rows.
    """

    def __init__(self, stumps: int = 200, learning_rate: float = 1.0, bins: int = 32):
        super().__init__(bins)
        self.stumps = stumps
        self.learning_rate = learning_rate

    def _boost(self, binned_data: BinnedDataset) -> list[Tree]:
        row_count = sum(binned_data.class_counts())
        stumps, is_perfect_fit = [], False
        while len(stumps) < self.stumps and not is_perfect_fit:
            fit_stumps = partial(
                _fit_next_stumps,
                self.stumps - len(stumps),
                self.learning_rate,
                row_count,
            )
            new_stumps, is_perfect_fit = binned_data.learn(
                fit_stumps, stumps, _class_weights
            )
            stumps += new_stumps
        return [
            [feature, split_bin, *(vote / len(stumps) for vote in votes)]
            for feature, split_bin, *votes in stumps
        ]


class _LogLossBooster(_Booster):
    """A booster that takes one Newton step on the log loss per tree. Subclasses set the base score and split criterion."""

    ridge: float
    # Index of the statistic used to weight rows when computing split gain.
    split_weight: int

    def __init__(
        self,
        trees: int = 100,
        max_depth: int = 3,
        learning_rate: float = 0.1,
        bins: int = 32,
    ):
        super().__init__(bins)
        self.trees = trees
        self.max_depth = max_depth
        self.learning_rate = learning_rate

    @abstractmethod
    def _initial_log_odds(self, binned_data: BinnedDataset) -> float:
        """Return the base score, in log odds, before any trees are added."""

    def _boost(self, binned_data: BinnedDataset) -> list[Tree]:
        ensemble: list[Tree] = [self._initial_log_odds(binned_data)]
        for _ in range(self.trees):
            ensemble.append(self._grow(binned_data, ensemble))
        return ensemble

    def _grow(self, binned_data: BinnedDataset, ensemble: list[Tree]) -> Tree:
        """Grow one tree level by level. Node n has children 2n and 2n + 1."""
        split_rule = _SplitRule(
            self.max_depth, self.learning_rate, self.ridge, self.split_weight
        )
        splits, values, frontier = {}, {}, [1]
        while frontier:
            routing_tree = _build_nested_tree(
                splits,
                dict.fromkeys(values, -1)
                | {node: i for i, node in enumerate(frontier)},
            )
            grow_levels = partial(split_rule.deepen, frontier)
            new_splits, new_values, frontier = binned_data.learn(
                grow_levels, ensemble, _log_loss_statistics, routing_tree, len(frontier)
            )
            splits.update(new_splits)
            values.update(new_values)
        return _build_nested_tree(splits, values)


class GradientBoosting(_LogLossBooster):
    """Gradient boosting that starts from the prior log odds and selects splits by least squares on the residuals."""

    ridge = 0.0
    split_weight = _ROWS

    def _initial_log_odds(self, binned_data: BinnedDataset) -> float:
        positives, negatives = binned_data.class_counts()
        return math.log(max(positives, TOLERANCE) / max(negatives, TOLERANCE))


class NewtonBoosting(_LogLossBooster):
    """Newton boosting that starts from zero log odds and uses second-order gain with an L2 leaf penalty of 1."""

    ridge = 1.0
    split_weight = _CURVATURE

    def _initial_log_odds(self, binned_data: BinnedDataset) -> float:
        return 0.0


@dataclass(frozen=True)
class _SplitRule:
    """The `_LogLossBooster` hyperparameters needed to grow trees on an executor."""

    max_depth: int
    learning_rate: float
    ridge: float
    split_weight: int

    def deepen(
        self, nodes: list[int], histograms: list[JointHistogram]
    ) -> tuple[list, list, list[int]]:
        """Grow as many levels as the histograms allow. Return (node, split) pairs, (node, value) pairs and the frontier."""
        splits, values, frontier = {}, {}, dict(zip(nodes, histograms))
        while frontier and all(
            histogram.covers_all_features() for histogram in frontier.values()
        ):
            parents, frontier = frontier, {}
            for node, histogram in parents.items():
                sums = histogram.per_feature()
                values[node] = self._leaf_value(sums[:, 0])
                split = _find_best_split(
                    sums[_RESIDUAL], sums[self.split_weight], self.ridge
                )
                if split is None:
                    continue
                feature, split_bin = splits[node] = split
                is_left = np.arange(sums.shape[2]) < split_bin
                for child, bin_mask in ((2 * node, is_left), (2 * node + 1, ~is_left)):
                    values[child] = self._leaf_value(sums[:, feature, bin_mask])
                    if node.bit_length() < self.max_depth:
                        frontier[child] = histogram.weighted(feature, bin_mask[None])
        return list(splits.items()), list(values.items()), list(frontier)

    def _leaf_value(self, sums_by_bin: np.ndarray) -> float:
        residual, hessian, _ = sums_by_bin.sum(axis=1).tolist()
        return self.learning_rate * residual / max(hessian + self.ridge, TOLERANCE)


def _fit_next_stumps(
    wanted: int, learning_rate: float, row_count: int, histograms: list[JointHistogram]
) -> tuple[list[Tree], bool]:
    """Fit up to `wanted` AdaBoost stumps from one histogram. Return them and whether the last is a perfect fit."""
    stumps, (histogram,) = [], histograms
    while len(stumps) < wanted and histogram.covers_all_features():
        weights = histogram.per_feature()
        weights /= weights[:, 0].sum()
        feature, split_bin = _find_best_split(
            weights[0] - weights[1], weights[0] + weights[1], ridge=0.0
        ) or (0, 1)
        pos_weights, neg_weights = np.add.reduceat(
            weights[:, feature], [0, split_bin], axis=1
        )
        # Smooth each class by half a row's weight to keep a pure leaf's vote finite (Schapire and Singer, 1999).
        votes = learning_rate * np.log(
            (pos_weights + 0.5 / row_count) / (neg_weights + 0.5 / row_count)
        )
        stumps.append([feature, split_bin, *votes.tolist()])
        if not np.minimum(pos_weights, neg_weights).any():
            return stumps, True
        # Weight updates depend only on class and bin, so the histogram can be reweighted without another scan.
        vote_by_bin = np.where(np.arange(weights.shape[2]) < split_bin, *votes)
        histogram = histogram.weighted(
            feature, np.array(_class_weights(vote_by_bin, 1.0, 1.0))
        )
    return stumps, False


def _class_weights(
    log_odds: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> list[np.ndarray]:
    """Return each cell's exponential loss, separately for its positive and negative rows."""
    return [positives * np.exp(-log_odds / 2), negatives * np.exp(log_odds / 2)]


def _log_loss_statistics(
    log_odds: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> list[np.ndarray]:
    """Return each cell's residual (negative gradient), Hessian and row count."""
    counts = positives + negatives
    probability = np.exp(-np.logaddexp(0, -log_odds))
    return [
        positives - counts * probability,
        counts * probability * (1 - probability),
        counts,
    ]


def _find_best_split(
    target_sums: np.ndarray, weight_sums: np.ndarray, ridge: float
) -> tuple[int, int] | None:
    """Return the highest-gain split as (feature, first bin of the right child), or None if no split has positive gain.

    Each child scores its squared target sum divided by its regularized weight. Both arrays have shape (feature, bin).
    Gains within floating-point tolerance are treated as ties and the first is selected, so Spark's summation order
    cannot change the tree.
    """
    sums = np.array([target_sums, weight_sums])
    left = sums.cumsum(axis=2)[:, :, :-1]
    right = sums[:, :, ::-1].cumsum(axis=2)[:, :, -2::-1]

    def score_node(node_sums: np.ndarray) -> np.ndarray:
        return node_sums[0] ** 2 / np.where(
            node_sums[1] > 0, node_sums[1] + ridge, np.inf
        )

    scores = np.where(
        (left[1] > 0) & (right[1] > 0), score_node(left) + score_node(right), 0.0
    )
    tie_threshold = scores.max() * (1 - TOLERANCE)
    if tie_threshold <= score_node(sums[:, 0].sum(axis=1)) + TOLERANCE**2:
        return None
    feature, last_left_bin = np.argwhere(scores >= tie_threshold)[0].tolist()
    return feature, last_left_bin + 1


def _build_nested_tree(
    splits: dict[int, tuple[int, int]], values: dict[int, float], node: int = 1
) -> Tree:
    if node not in splits:
        return values[node]
    return [
        *splits[node],
        _build_nested_tree(splits, values, 2 * node),
        _build_nested_tree(splits, values, 2 * node + 1),
    ]
