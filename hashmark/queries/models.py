"""Queries that train, apply and evaluate classifiers.

Each `completion_<model>` query returns all scored plays and publishes its holdout reports as views named
`completion_<model>_<report>`.
"""

from pyspark.sql import DataFrame, SparkSession

from hashmark.conventions import PLAY
from hashmark.jobs.loading import unpack, drop_null_keys
from hashmark.jobs.scoring import score_plays, train_model
from hashmark.ml import harness, metrics
from hashmark.ml.splits import is_held_out
from hashmark.plans import models, reports
from hashmark.plans.views import publish
from hashmark.queries.passing import expected_completion
from hashmark.sources.catalog import Database
from hashmark.sources.delivery import ArchivedDelivery
from hashmark.sources.folders import materialize, create_scratch_folder
from hashmark.sources.tables import RawTables, read_table


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the five geometry features of each model play with each of the three supported scalers."""
    return models.scaled_features(_materialize_model_plays(spark, folder))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model plays with a reproducible random 20% flagged as the test set."""
    return models.build_model_plays(RawTables.in_folder(spark, folder)).withColumn(
        "is_test", is_held_out(PLAY)
    )


def completion_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Predict completion from receiver geometry using logistic regression without an intercept."""
    return _score_and_report(spark, folder, "logistic")


def completion_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Predict completion from receiver geometry using a random forest of ten unpruned trees."""
    return _score_and_report(spark, folder, "random_forest")


def completion_bounded_forest(
    spark: SparkSession, folder: str, min_leaf: int = 1
) -> DataFrame:
    """Predict completion using a random forest with at least `min_leaf` sampled plays per leaf (1 means unpruned)."""
    model_spec = models.build_geometry_model_spec("random_forest", min_leaf=min_leaf)
    return harness.train_and_evaluate(
        _materialize_model_plays(spark, folder), model_spec
    ).scored.drop(*models.GEOMETRY_FEATURES)


def completion_adaboost(spark: SparkSession, folder: str) -> DataFrame:
    """Predict completion from receiver geometry using AdaBoost with 200 decision stumps."""
    return _score_and_report(spark, folder, "adaboost")


def completion_gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Predict completion from receiver geometry using 100 gradient-boosted trees."""
    return _score_and_report(spark, folder, "gradient_boosting")


def completion_newton_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Predict completion from receiver geometry using 100 second-order, regularised boosted trees."""
    return _score_and_report(spark, folder, "newton_boosting")


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intercept and feature coefficients of `completion_logistic`."""
    return _evaluate(spark, folder, "logistic").coefficients()


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all five geometry classifiers on the same holdout set."""
    return harness.compare_models(_evaluate_all(spark, folder))


def model_roc_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full holdout ROC curves of all five classifiers, with precision at each point; `tpr` is recall."""
    curves = metrics.ScoreDistribution(
        harness.union_holdout_scores(_evaluate_all(spark, folder)), ["model"]
    ).roc_curve()
    return curves.withColumn("precision", curves.tp / (curves.tp + curves.fp))


def model_class_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report holdout confusion matrix counts, precision, recall and F1 per classifier and class."""
    renames = {
        f"predicted_{n}": f"predicted_{name.replace('-', '_')}"
        for n, name in enumerate(models.CLASS_NAMES)
    }
    return harness.build_class_reports(_evaluate_all(spark, folder)).withColumnsRenamed(
        renames
    )


def geometry_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the contribution of each feature, and of receiver geometry as a whole, to completion prediction."""
    return models.geometry_ablation(
        _materialize_model_plays(spark, folder), read_table(spark, folder, "games")
    )


def expected_completion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each pass's out-of-sample completion probability from throw, pressure and coverage features."""
    return models.predict_completion_probabilities(
        materialize(expected_completion(spark, folder), "completion-features")
    )


def completion_over_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each passer's actual completion rate with the model's expected rate for the same throws."""
    return reports.completion_over_expected(expected_completion_model(spark, folder))


def score_delivered_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the logistic classifier on the stored plays and save it, then reload it to score the delivered plays."""
    database = Database.scratch(spark, "scoring")
    model_path = f"{create_scratch_folder(spark, 'model')}/logistic"
    is_fitted = train_model(RawTables.in_folder(spark, folder), model_path)
    delivered_tables = drop_null_keys(unpack(ArchivedDelivery.in_folder(spark, folder)))
    return score_plays(delivered_tables, model_path if is_fitted else None, database)


def class_prediction_error(spark: SparkSession, folder: str) -> DataFrame:
    """Count the feed's home-win forecasts by actual and predicted class."""
    return metrics.class_prediction_error(_load_home_win_forecasts(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, F1 and support for the feed's home-win forecasts."""
    return metrics.classification_report(_load_home_win_forecasts(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full per-class and pooled ROC curves for the feed's home-win forecasts."""
    return metrics.ScoreDistribution(
        _load_home_win_forecasts(spark, folder)
    ).roc_curve()


def roc_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact ROC AUC values for the feed's home-win forecasts."""
    return metrics.ScoreDistribution(
        _load_home_win_forecasts(spark, folder)
    ).roc_areas()


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the precision-recall curve and average precision for the feed's home-win forecasts."""
    return metrics.ScoreDistribution(
        _load_home_win_forecasts(spark, folder)
    ).precision_recall_curve()


def _materialize_model_plays(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        models.build_model_plays(RawTables.in_folder(spark, folder)), "model-plays"
    )


def _evaluate(spark: SparkSession, folder: str, model: str) -> harness.Evaluation:
    return harness.train_and_evaluate(
        _materialize_model_plays(spark, folder), models.build_geometry_model_spec(model)
    )


def _evaluate_all(spark: SparkSession, folder: str) -> dict[str, harness.Evaluation]:
    return models.evaluate_geometry_models(_materialize_model_plays(spark, folder))


def _score_and_report(spark: SparkSession, folder: str, model: str) -> DataFrame:
    evaluation = _evaluate(spark, folder, model)
    for name, report in evaluation.reports().items():
        publish(report, f"completion_{model}_{name}")
    return evaluation.scored.drop(*models.GEOMETRY_FEATURES)


def _load_home_win_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return models.home_win_forecasts(
        read_table(spark, folder, "play_by_play"), read_table(spark, folder, "games")
    )
