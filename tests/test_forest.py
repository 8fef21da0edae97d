"""Tests that the random forest matches a recursive reference and is independent of how training is distributed."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from hashmark.ml import harness
from hashmark.ml.forest import RandomForest
from hashmark.ml.trees import LEAF, NUM_SPLIT_BINS, TreeBuilder
from tests import brute_force
from tests.test_models import create_labeled_df, predict_probabilities, recipe


def make_noisy_dataset(num_rows, seed=1):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(num_rows, 5))
    return features, (
        rng.random(num_rows) < brute_force.sigmoid(3 * features[:, 0] * features[:, 1])
    ).astype(int)


@pytest.mark.parametrize("min_leaf", [1, 7])
def test_every_node_uses_valid_split_with_lowest_impurity(min_leaf):
    features, labels = make_noisy_dataset(300)
    features[0, 0], features[1] = 1e9, features[2]
    tree = TreeBuilder(5, 5, min_leaf).grow_in_memory(
        np.ones(1, np.uint64), features, np.eye(2)[labels]
    )

    def compute_impurity(indices, left_mask):
        child_labels = labels[indices[left_mask]], labels[indices[~left_mask]]
        return (
            sum(len(y) * y.var() for y in child_labels)
            if min(map(len, child_labels)) >= min_leaf
            else np.inf
        )

    def check_subtree(node, indices):
        splits = [
            (values, threshold)
            for values in features[indices].T
            for threshold in np.linspace(
                values.min(), values.max(), NUM_SPLIT_BINS + 1
            )[1:-1]
        ]
        min_impurity = min(
            compute_impurity(indices, values < threshold)
            for values, threshold in splits
        )
        assert tree.shares()[node] == labels[indices].mean()
        if tree.nodes.feature[node] == LEAF:
            assert min_impurity == np.inf or labels[indices].var() == 0
            return
        left_mask = (
            features[indices, tree.nodes.feature[node]] < tree.nodes.threshold[node]
        )
        assert compute_impurity(indices, left_mask) == pytest.approx(min_impurity)
        check_subtree(tree.nodes.child[node], indices[left_mask])
        check_subtree(tree.nodes.child[node] + 1, indices[~left_mask])

    check_subtree(0, np.arange(300))


def test_predictions_are_unaffected_by_subtree_size_partitioning_and_save_load(
    spark, monkeypatch, tmp_path
):
    train_df = create_labeled_df(spark, *make_noisy_dataset(600))
    test_df = create_labeled_df(spark, *make_noisy_dataset(600, seed=2))
    baseline_model = recipe(RandomForest()).fit(train_df)
    monkeypatch.setattr(harness, "MIN_ROWS_PER_TASK", 200)
    monkeypatch.setattr("hashmark.ml.forest.SCORED_ROWS_PER_GROUP", 100)
    recipe(RandomForest(subtree_rows=200)).fit(train_df).save(str(tmp_path / "model"))
    partitioned_model = PipelineModel.load(str(tmp_path / "model"))
    assert (
        partitioned_model.stages[-1].subtrees.count()
        > 2 * baseline_model.stages[-1].subtrees.count()
    )
    assert (
        predict_probabilities(baseline_model, test_df)
        == predict_probabilities(partitioned_model, test_df)
    ).all()


def test_large_forest_is_stored_in_subtree_table_without_pruning(spark):
    features, labels = make_noisy_dataset(50_000)
    evaluation = harness.train_and_evaluate(
        create_labeled_df(spark, features, labels), recipe(RandomForest(trees=3))
    )
    forest = evaluation.model.stages[-1]
    assert (
        len(forest.getOrDefault(forest.top))
        < 1000
        < 20_000
        < forest.subtrees.agg(F.sum(size("child"))).first()[0]
    )
    scored_pdf = evaluation.scored.toPandas()
    assert set((3 * scored_pdf.probability).round(6)) == {0, 1, 2, 3}
    accuracy = (
        (scored_pdf.prediction == scored_pdf.y).groupby(scored_pdf.is_test).mean()
    )
    assert accuracy[False] > 0.9 and accuracy[True] > 0.65


def test_rows_with_identical_features_share_a_leaf(spark):
    df = create_labeled_df(spark, np.zeros((400, 5)), np.arange(400) % 4 // 3)
    assert predict_probabilities(recipe(RandomForest()).fit(df), df) == pytest.approx(
        0.25, abs=0.03
    )
