"""Cross-validate logistic regression on several feature subsets, sharing each table scan across all models."""

from collections.abc import Collection, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, when

from hashmark.conventions import TOLERANCE
from hashmark.operators.partials import reduce_to_array
from hashmark.session import register_module_by_value, create_small_dataframe
from hashmark.sources.folders import held

register_module_by_value(__name__)

MAX_ITERATIONS = 100


def cross_validated_losses(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    fold_col: str,
    ablations: Mapping[str, Collection[str]],
) -> DataFrame:
    """Return the `scored` row count, mean `log_loss` and `brier_score` for each ablation.

    `ablations` maps a name to the features to exclude. Each value of `fold_col`, including null, is scored by a model
    trained on the other folds. A fold is skipped if its training data is missing a class.
    Models have no intercept and use an L2 penalty of 1 on the summed loss.
    Training collects only each model's loss, gradient and Hessian to the driver.
    """
    fold_counts = (
        df.groupBy(fold_col)
        .agg(count_if(col(label_col) == 0), count_if(col(label_col) == 1))
        .collect()
    )
    class_counts = np.array([row[1:] for row in fold_counts], int).reshape(-1, 2)
    is_valid_fold = (class_counts.sum(axis=0) - class_counts).min(axis=1) > 0
    scored_count, mean_losses = int(class_counts[is_valid_fold].sum()), [
        (None, None)
    ] * len(ablations)
    if scored_count:
        fold_id = coalesce(
            *[
                when(col(fold_col).eqNullSafe(row[0]), index)
                for index, row in enumerate(fold_counts)
            ]
        )
        feature_mask = np.array(
            [
                [name not in excluded for name in feature_cols]
                for excluded in ablations.values()
            ]
        )
        with held(df.select(fold_id.alias("fold"), label_col, *feature_cols)) as cv_df:
            mean_losses = (
                _sum_errors(
                    cv_df, _fit(cv_df, feature_mask, len(fold_counts)), is_valid_fold
                )
                / scored_count
            ).tolist()
    results = [
        (name, scored_count, *losses) for name, losses in zip(ablations, mean_losses)
    ]
    return create_small_dataframe(
        df.sparkSession,
        results,
        "left_out string, scored long, log_loss double, brier_score double",
    )


def _fit(df: DataFrame, feature_mask: np.ndarray, num_folds: int) -> np.ndarray:
    """Fit weights of shape (feature subset, held-out fold, feature) by Newton's method, halving steps that raise the loss."""
    num_subsets, num_features = feature_mask.shape
    weights = np.zeros((num_subsets, num_folds, num_features))
    step = np.zeros((num_subsets, num_folds, num_features))
    best_loss = np.full((num_subsets, num_folds), np.inf)
    for _ in range(MAX_ITERATIONS):
        trial_weights = weights + step
        loss, gradient, hessian = _compute_loss_and_derivatives(df, trial_weights)
        gradient = (gradient + trial_weights) * feature_mask[:, None]
        hessian = hessian * (
            feature_mask[:, None, :, None] & feature_mask[:, None, None, :]
        ) + np.eye(num_features)
        loss += (trial_weights**2).sum(axis=2) / 2
        accepted = loss <= best_loss * (1 + TOLERANCE)
        weights[accepted], best_loss[accepted] = trial_weights[accepted], loss[accepted]
        step = np.where(
            accepted[..., None],
            -np.linalg.solve(hessian, gradient[..., None])[..., 0],
            step / 2,
        )
        if np.abs(step).max() < TOLERANCE:
            break
    return weights + step


def _compute_loss_and_derivatives(
    df: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each model's summed log loss, gradient and Hessian over its training rows."""
    num_subsets, num_folds, num_features = weights.shape

    def accumulate(sums: np.ndarray, columns: list[np.ndarray]) -> None:
        fold_ids = columns[0]
        labels = columns[1]
        features = np.column_stack(columns[2:])
        outer_products = (features[:, :, None] * features[:, None, :]).reshape(
            len(features), -1
        )
        for test_fold in range(num_folds):
            is_train = fold_ids != test_fold
            margins = weights[:, test_fold] @ features.T
            probabilities = _sigmoid(margins)
            losses = (np.logaddexp(0, margins) - labels * margins) @ is_train[:, None]
            gradients = is_train * (probabilities - labels) @ features
            hessians = is_train * probabilities * (1 - probabilities) @ outer_products
            sums[:, test_fold] += np.hstack([losses, gradients, hessians])

    sums = reduce_to_array(
        df, (num_subsets, num_folds, 1 + num_features + num_features**2), accumulate
    )
    return (
        sums[..., 0],
        sums[..., 1 : 1 + num_features],
        sums[..., 1 + num_features :].reshape(
            num_subsets, num_folds, num_features, num_features
        ),
    )


def _sum_errors(
    df: DataFrame, weights: np.ndarray, is_valid_fold: np.ndarray
) -> np.ndarray:
    def accumulate(sums: np.ndarray, columns: list[np.ndarray]) -> None:
        fold_ids = columns[0]
        labels = columns[1]
        features = np.column_stack(columns[2:])
        margins = (weights[:, fold_ids] * features).sum(axis=2)
        errors = np.stack(
            [
                np.logaddexp(0, margins) - labels * margins,
                (_sigmoid(margins) - labels) ** 2,
            ],
            axis=1,
        )
        sums += errors @ is_valid_fold[fold_ids]

    return reduce_to_array(df, (len(weights), 2), accumulate)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
