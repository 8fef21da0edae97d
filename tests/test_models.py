"""Tests for the classifiers against brute-force reference implementations, and for the training harness."""

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import RobustScaler
from pyspark.sql.functions import avg, col, expr, spark_partition_id, when

from hashmark.ml import harness
from hashmark.ml.ablation import cross_validated_losses
from hashmark.ml.boosting import AdaBoost, GradientBoosting, NewtonBoosting
from hashmark.ml.harness import ModelSpec
from hashmark.ml.histograms import compute_quantile_thresholds
from hashmark.ml.logistic import RidgeLogistic
from hashmark.ml.scaling import Scaler
from hashmark.ml.splits import assign_fold, is_held_out
from hashmark.operators.partials import ARRAYS_PER_TASK, sum_and_finalize
from hashmark.plans.models import build_geometry_model_spec
from tests import brute_force
from tests.support import assert_same_rows

FEATURE_NAMES = list("abcde")
RNG = np.random.default_rng(6)
# Cardinality is low enough that every distinct value is a candidate threshold. The last feature is constant.
FEATURES = RNG.integers([25, 12, 6, 2, 1], size=(400, 5)) + 1.0
LABELS = (
    RNG.random(400)
    < brute_force.sigmoid(FEATURES[:, 0] / 6 - FEATURES[:, 1] * FEATURES[:, 3] / 5)
).astype(int)


def create_labeled_df(spark, features=FEATURES, labels=LABELS):
    return spark.createDataFrame(
        pa.table(
            {
                "id": np.arange(len(labels)),
                "y": labels,
                **dict(zip(FEATURE_NAMES, features.T)),
            }
        )
    )


def recipe(classifier, scaler=None):
    return ModelSpec(["id"], "y", FEATURE_NAMES, classifier, scaler)


def predict_probabilities(model, df):
    return np.array(
        [row.probability for row in harness.score(model, df).orderBy("id").collect()]
    )


@pytest.mark.parametrize(
    ("booster", "depth", "tasks"),
    [(GradientBoosting, 3, 8), (NewtonBoosting, 3, 12), (NewtonBoosting, 5, 8)],
)
def test_boosted_trees_match_exhaustive_search(spark, configure, booster, depth, tasks):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", tasks)
    model = recipe(booster(trees=6, max_depth=depth), Scaler("standard")).fit(
        create_labeled_df(spark)
    )
    expected = brute_force.boosted_probabilities(
        FEATURES, LABELS, 6, depth, second_order=booster is NewtonBoosting
    )
    assert predict_probabilities(model, create_labeled_df(spark)) == pytest.approx(
        expected, abs=1e-9
    )


def test_adaboost_matches_exhaustive_search_after_save_and_load(spark, tmp_path):
    recipe(AdaBoost(stumps=25), Scaler("minmax")).fit(create_labeled_df(spark)).save(
        str(tmp_path / "model")
    )
    reloaded = PipelineModel.load(str(tmp_path / "model"))
    expected = brute_force.adaboost_probabilities(FEATURES, LABELS, 25)
    assert predict_probabilities(reloaded, create_labeled_df(spark)) == pytest.approx(
        expected, abs=1e-11
    )


@pytest.mark.parametrize(
    "booster", [AdaBoost(stumps=2), GradientBoosting(trees=1), NewtonBoosting(trees=1)]
)
def test_boosting_does_not_collect_histograms_to_driver(spark, monkeypatch, booster):
    rng = np.random.default_rng(8)
    df = create_labeled_df(
        spark, rng.integers(30, size=(3000, 5)) * 1.0, rng.integers(2, size=3000)
    )
    to_arrow = type(df).toArrow
    collect = type(df).collect
    result_sizes = []

    def track_result_size(action):
        def wrapper(self):
            result_sizes.append(len(pickle.dumps(result := action(self))))
            return result

        return wrapper

    monkeypatch.setattr(type(df), "toArrow", track_result_size(to_arrow))
    monkeypatch.setattr(type(df), "collect", track_result_size(collect))
    recipe(booster).fit(df)
    assert sum(result_sizes) < 20_000


@pytest.mark.parametrize("tasks", [1, ARRAYS_PER_TASK + 1])
def test_partial_sums_are_finalized_once_for_any_task_count(spark, tasks):
    def accumulate(sums, columns):
        np.add.at(sums, columns[0] % 3, columns[0])

    actual = sum_and_finalize(
        spark.range(10, numPartitions=tasks),
        (4,),
        accumulate,
        lambda sums: sums.tolist(),
    )
    assert actual == [18, 12, 15, 0]


def test_adaboost_stops_early_on_perfect_fit(spark):
    labels = (FEATURES[:, 1] > 4).astype(int)
    model = recipe(AdaBoost()).fit(create_labeled_df(spark, labels=labels))
    assert len(model.stages[-1].trees) == 1
    assert (
        predict_probabilities(model, create_labeled_df(spark)).round() == labels
    ).all()


@pytest.mark.parametrize(
    ("booster", "averaged_votes"),
    [(AdaBoost(stumps=3), 3), (GradientBoosting(trees=2), 1)],
)
def test_constant_features_predict_from_prior_log_odds(spark, booster, averaged_votes):
    df = create_labeled_df(spark, features=FEATURES * 0)
    expected = brute_force.sigmoid(
        np.log(LABELS.mean() / (1 - LABELS.mean())) / averaged_votes
    )
    assert predict_probabilities(recipe(booster).fit(df), df) == pytest.approx(
        expected, abs=1e-6
    )


def test_logistic_weights_are_optimal_with_constant_feature(spark):
    weights = (
        recipe(RidgeLogistic())
        .fit(create_labeled_df(spark))
        .stages[-1]
        .coefficients.toArray()
    )
    assert weights == pytest.approx(
        brute_force.fit_logistic_weights(FEATURES, LABELS, penalty=1), abs=1e-4
    )


@pytest.mark.parametrize("forest", [True, False])
def test_fit_is_independent_of_partitioning_and_holdout_labels(spark, forest):
    classifier = (
        build_geometry_model_spec("random_forest").classifier
        if forest
        else NewtonBoosting(trees=3, bins=8)
    )
    df = create_labeled_df(spark)
    perturbed_df = df.withColumn(
        "y", when(is_held_out(["id"]), 1 - df.y).otherwise(df.y)
    ).repartition(7)
    spec = recipe(classifier, Scaler("maxabs"))
    first, second = (
        harness.train_and_evaluate(input_df, spec) for input_df in (df, perturbed_df)
    )
    assert_same_rows(first.scored.drop("y"), second.scored.drop("y"))


def test_out_of_fold_scores_do_not_leak_labels(spark):
    df = create_labeled_df(spark)
    in_fold = assign_fold(["id"], 2) == 0
    flipped_df = df.withColumn("y", when(in_fold, 1 - df.y).otherwise(df.y))
    first, second = (
        harness.score_out_of_fold(input_df, recipe(RidgeLogistic()), 2)
        for input_df in (df, flipped_df)
    )
    assert first.count() == 400
    assert_same_rows(first.filter(in_fold).drop("y"), second.filter(in_fold).drop("y"))


def test_harness_supports_mllib_stages_and_custom_test_share(spark):
    evaluation = harness.train_and_evaluate(
        create_labeled_df(spark), recipe(GBTClassifier(maxIter=2), RobustScaler()), 0.5
    )
    (summary,) = harness.compare_models({"trees": evaluation}).collect()
    assert summary.test_rows == pytest.approx(200, abs=40)
    assert summary.test_rows == summary.tp + summary.fp + summary.tn + summary.fn
    assert summary.roc_area == pytest.approx(
        brute_force.roc_area(*zip(*evaluation.held_out().collect()))
    )


def test_scaler_can_be_fit_on_training_rows_only(spark):
    spec = replace(recipe(RidgeLogistic(), Scaler("maxabs")), features=["a"])
    df = create_labeled_df(spark).withColumn(
        "a", when(is_held_out(["id"]), 1000.0).otherwise(col("a"))
    )
    for scale_on, expected_max in (("all", 1000), ("train", 25)):
        scaler = harness.train_and_evaluate(df, spec, scale_on=scale_on).model.stages[1]
        assert scaler.getOrDefault("divisors") == [expected_max]


def test_single_class_input_yields_null_predictions_and_metrics(spark):
    evaluation = harness.train_and_evaluate(
        create_labeled_df(spark, labels=LABELS * 0), recipe(RidgeLogistic(), Scaler())
    )
    assert evaluation.scored.select(
        "probability", "prediction"
    ).distinct().collect() == [(None, None)]
    assert [row.weight for row in evaluation.coefficients().collect()] == [
        0,
        *[None] * 5,
    ]
    (summary,) = harness.compare_models({"logistic": evaluation}).collect()
    assert (summary.total_rows, set(summary[4:])) == (400, {None})
    class_reports = harness.build_class_reports({"logistic": evaluation}).collect()
    assert class_reports == [
        ("logistic", 0, summary.test_rows, *[None] * 5),
        ("logistic", 1, 0, *[None] * 5),
    ]


def test_empty_holdout_yields_zero_counts_and_null_auc(spark):
    evaluation = harness.train_and_evaluate(
        create_labeled_df(spark), recipe(RidgeLogistic(), Scaler()), test_share=0.0
    )
    assert harness.compare_models({"logistic": evaluation}).collect() == [
        ("logistic", 400, 400, *[0] * 8, None, None)
    ]


def test_quantile_thresholds_are_robust_to_outliers(spark):
    values = np.append(RNG.gamma(2, 50, 5000), [1e9, -1e300])
    (thresholds,) = compute_quantile_thresholds(
        spark.createDataFrame(pa.table({"area": values})), ["area"], 32
    )
    assert [(values < threshold).mean() for threshold in thresholds] == pytest.approx(
        np.arange(1, 32) / 32, abs=0.01
    )


def test_large_training_set_is_distributed_across_partitions(spark):
    class PartitionCountingLogistic(RidgeLogistic):
        def _fit(self, dataset):
            partition_counts.append(
                dataset.select(spark_partition_id()).distinct().count()
            )
            return super()._fit(dataset)

    partition_counts = []
    features = np.tile(FEATURES, (125, 1))
    labels = np.tile(LABELS, 125)
    weights = (
        recipe(PartitionCountingLogistic())
        .fit(create_labeled_df(spark, features, labels))
        .stages[-1]
        .coefficients.toArray()
    )
    assert partition_counts == [min(10, spark.sparkContext.defaultParallelism)]
    assert weights == pytest.approx(
        brute_force.fit_logistic_weights(FEATURES, LABELS, penalty=1 / 125), abs=1e-4
    )


def test_class_names_do_not_affect_metrics(spark):
    evaluation = harness.train_and_evaluate(
        create_labeled_df(spark),
        replace(recipe(RidgeLogistic()), class_names=("no", "yes")),
    )
    reports = evaluation.reports()
    baseline_reports = harness.build_score_reports(evaluation.held_out())
    for name, report in baseline_reports.items():
        assert_same_rows(reports[name].select(report.columns), report)
    assert dict(
        reports["classification_report"].select("label", "class_name").collect()
    ) == {0: "no", 1: "yes"}
    assert reports["class_prediction_error"].filter(
        "actual = 0 AND predicted = 1"
    ).first()[:4] == (0, "no", 1, "yes")
    class_names = dict(reports["roc_areas"].select("curve", "class_name").collect())
    assert class_names == {
        "class_0": "no",
        "class_1": "yes",
        "micro": None,
        "macro": None,
    }


def test_cross_validation_matches_per_fold_fits(spark):
    df = create_labeled_df(spark).withColumn("fold", expr("nullif(id % 3, 0)"))
    folds = np.arange(400) % 3
    ablations = {"none": [], "two": ["a", "c"]}
    for name, scored_count, log_loss, brier_score in cross_validated_losses(
        df, "y", FEATURE_NAMES, "fold", ablations
    ).collect():
        features = FEATURES[
            :, [column not in ablations[name] for column in FEATURE_NAMES]
        ]
        weights = np.array(
            [
                brute_force.fit_logistic_weights(
                    features[folds != n], LABELS[folds != n], 1
                )
                for n in range(3)
            ]
        )
        errors = np.abs(
            LABELS - brute_force.sigmoid((features * weights[folds]).sum(axis=1))
        )
        assert (scored_count, log_loss, brier_score) == pytest.approx(
            (400, -np.log1p(-errors).mean(), (errors**2).mean())
        )
    single_class_losses_df = cross_validated_losses(
        df.withColumn("fold", df.y), "y", FEATURE_NAMES, "fold", {"none": []}
    )
    assert single_class_losses_df.collect() == [("none", 0, None, None)]


def test_holdout_is_twenty_percent_of_each_game(spark):
    plays_df = spark.range(40_000).selectExpr(
        "id div 10000 AS game_id", "id % 10000 AS play_id"
    )
    shares = (
        plays_df.groupBy("game_id")
        .agg(avg(is_held_out(plays_df.columns).cast("int")))
        .collect()
    )
    assert [share for _, share in shares] == pytest.approx([0.2] * 4, abs=0.016)
