"""Brute-force NumPy reference implementations of the models and metrics, run on whole tables in memory."""

import numpy as np


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def fit_logistic_weights(features, labels, penalty=0.0):
    """Minimise the summed log loss plus `penalty` times half the squared L2 norm of the weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(12):
        probability = sigmoid(features @ weights)
        hessian = features.T * (
            probability * (1 - probability)
        ) @ features + penalty * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probability) - penalty * weights
        )
    return weights


def roc_area(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return np.mean((np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2)


def average_precision(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def find_leaf_masks(features, mask, score_fn, depth):
    """Grow a greedy tree, trying every feature value as a split threshold, and return each leaf's row mask."""
    best_split, best_score = None, score_fn(mask)
    for column in features.T if depth else ():
        for threshold in np.unique(column[mask])[1:]:
            children = mask & (column < threshold), mask & (column >= threshold)
            if sum(map(score_fn, children)) > best_score + 1e-9 * abs(best_score):
                best_split, best_score = children, sum(map(score_fn, children))
    return (
        [mask]
        if best_split is None
        else [
            leaf
            for child in best_split
            for leaf in find_leaf_masks(features, child, score_fn, depth - 1)
        ]
    )


def boosted_probabilities(features, labels, tree_count, max_depth, second_order):
    l2_penalty = float(second_order)
    margin = np.full(
        len(labels),
        0.0 if second_order else np.log(labels.mean() / (1 - labels.mean())),
    )

    def score_node(mask):
        return residual[mask].sum() ** 2 / (
            (hessian[mask].sum() if second_order else mask.sum()) + l2_penalty
        )

    for _ in range(tree_count):
        residual, hessian = labels - sigmoid(margin), sigmoid(margin) * sigmoid(-margin)
        for leaf in find_leaf_masks(
            features, np.ones(len(labels), bool), score_node, max_depth
        ):
            margin[leaf] += (
                0.1 * residual[leaf].sum() / (hessian[leaf].sum() + l2_penalty)
            )
    return sigmoid(margin)


def adaboost_probabilities(features, labels, stump_count):
    margin = np.zeros(len(labels))
    smoothing = 0.5 / len(labels)

    def sum_class_weights(mask):
        return weights[mask & (labels == 1)].sum(), weights[mask & (labels == 0)].sum()

    def score_purity(mask):
        return -np.prod(sum_class_weights(mask)) / weights[mask].sum()

    for _ in range(stump_count):
        weights = np.exp(-(2 * labels - 1) * margin)
        weights /= weights.sum()
        for leaf in find_leaf_masks(
            features, np.ones(len(labels), bool), score_purity, 1
        ):
            positive, negative = sum_class_weights(leaf)
            margin[leaf] += np.log((positive + smoothing) / (negative + smoothing)) / 2
    return sigmoid(2 * margin / stump_count)
