"""Tests for classification metrics against known expected values."""

import numpy as np
import pyarrow as pa
import pytest

from hashmark.ml import metrics
from hashmark.operators.skew import WINDOW_ROW_LIMIT
from hashmark.session import create_small_dataframe
from tests import brute_force
from tests.support import assert_same_rows


def scored(spark, labels, scores):
    return create_small_dataframe(spark, zip(labels, scores), "label int, score double")


def test_metrics_match_known_values(spark):
    scored_df = scored(spark, [0, 0, 1, 1, None, 1], [0.1, 0.4, 0.35, 0.8, 0.9, None])
    distribution = metrics.ScoreDistribution(scored_df)
    assert dict(distribution.roc_areas().collect()) == {
        "class_0": 0.75,
        "class_1": 0.75,
        "micro": 13 / 16,
        "macro": 0.75,
    }
    assert (
        distribution.precision_recall_curve().first().average_precision
        == pytest.approx(5 / 6)
    )
    assert sorted(metrics.class_prediction_error(scored_df).collect()) == [
        (0, 0, 2),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, 1),
    ]
    assert sorted(metrics.classification_report(scored_df).collect()) == [
        (0, 2 / 3, 1, 0.8, 2),
        (1, 1, 0.5, 2 / 3, 2),
    ]


@pytest.mark.parametrize("count", [0, 2])
def test_metrics_handle_no_positive_labels(spark, count):
    scored_df = scored(spark, [0] * count, [0.5] * count)
    distribution = metrics.ScoreDistribution(scored_df)
    # Only the micro-averaged curve has both positives and negatives: each row is positive for class 0 and negative for class 1.
    undefined_aucs = dict.fromkeys(["class_0", "class_1", "macro"])
    assert dict(distribution.roc_areas().collect()) == undefined_aucs | {
        "micro": 0.5 if count else None
    }
    assert (
        distribution.precision_recall_curve().collect()
        == [(1, 0.5, 0, None, None)][:count]
    )
    assert metrics.classification_report(scored_df).filter("label = 1").collect() == [
        (1, 0, 0, 0, 0)
    ]


def test_partitioned_curves_match_brute_force_per_group(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = np.random.default_rng(5)
    labels = rng.integers(2, size=3000)
    scores = np.where(rng.random(3000) < 0.4, 7.0, rng.normal(labels * 30, 40).round(1))
    groups = rng.choice(["a", "b"], 3000, p=[0.9, 0.1])
    scored_df = spark.createDataFrame(
        pa.table({"group": groups, "label": labels, "score": scores})
    )
    baseline = metrics.ScoreDistribution(scored_df, ["group"])
    configure(WINDOW_ROW_LIMIT.setting, 200)
    partitioned = metrics.ScoreDistribution(scored_df, ["group"])

    roc_aucs = {
        row.group: row.area
        for row in partitioned.roc_areas().filter("curve = 'class_1'").collect()
    }
    average_precisions = dict(partitioned.average_precision().collect())
    for group in "ab":
        group_labels = labels[groups == group]
        group_scores = scores[groups == group]
        assert roc_aucs[group] == pytest.approx(
            brute_force.roc_area(group_labels, group_scores)
        )
        assert average_precisions[group] == pytest.approx(
            brute_force.average_precision(group_labels, group_scores)
        )
    assert_same_rows(partitioned.roc_curve(), baseline.roc_curve())
    assert_same_rows(
        partitioned.precision_recall_curve(), baseline.precision_recall_curve()
    )
