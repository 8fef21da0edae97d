"""Training and evaluation harness for probabilistic classifiers: scale, split, fit, score and report."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from hashmark.ml import metrics
from hashmark.ml.logistic import RidgeLogistic
from hashmark.ml.splits import ROW_HASH, SEED, TEST_FRACTION, assign_fold, is_held_out
from hashmark.operators.relational import union_all, union_with_source_label
from hashmark.session import run_concurrently, create_small_dataframe
from hashmark.sources.folders import held, materialize

# Training data is repartitioned across all cores, within these per-task bounds. This library's models give the same
# results for any partitioning.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class ModelSpec:
    """The input columns and estimators that define a classification pipeline.

    `keys` identify a row and `label` is 0 or 1. `classifier` is any ML estimator with a probability column.
    `scaler` is any estimator that maps one vector column to another; if omitted, features are not scaled.
    `class_names` are display names for classes 0 and 1, shown next to the numeric labels in reports.
    """

    keys: Sequence[str]
    label: str
    features: Sequence[str]
    classifier: Estimator
    scaler: Estimator | None = None
    class_names: Sequence[str] | None = None

    def fit(
        self, train_df: DataFrame, scale_from: DataFrame | None = None
    ) -> PipelineModel | None:
        """Fit the pipeline, or return None if a class is missing. The scaler is fitted on `scale_from` if provided."""
        row_count, has_both_classes = train_df.agg(
            count("*"), F.min(self.label) < F.max(self.label)
        ).first()
        if not has_both_classes:
            return None
        stages = [
            VectorAssembler(inputCols=list(self.features), outputCol="_assembled")
        ]
        if self.scaler is not None:
            params = {
                self.scaler.inputCol: "_assembled",
                self.scaler.outputCol: "_scaled",
            }
            stages.append(
                self.scaler.fit(
                    stages[0].transform(train_df if scale_from is None else scale_from),
                    params,
                )
            )
        features_col = stages[-1].getOutputCol()
        rows_per_core = (
            row_count / train_df.sparkSession.sparkContext.defaultParallelism
        )
        num_partitions = math.ceil(
            row_count / min(max(rows_per_core, MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK)
        )
        # MLlib samples by row position, so sort within partitions to make its estimators reproducible too.
        partitioned_df = train_df.repartition(
            num_partitions, *self.keys
        ).sortWithinPartitions(*self.keys)
        row_hash = xxhash64(*self.keys).alias(ROW_HASH)
        with held(
            PipelineModel(stages)
            .transform(partitioned_df)
            .select(self.label, features_col, row_hash)
        ) as prepared_df:
            params = {
                self.classifier.featuresCol: features_col,
                self.classifier.labelCol: self.label,
            }
            return PipelineModel([*stages, self.classifier.fit(prepared_df, params)])


def score(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Add the class 1 `probability` and `prediction` columns. Both are null if `model` is None."""
    if model is None:
        scored_df = rows.withColumn("probability", lit(None).cast("double"))
    else:
        probability = vector_to_array(col("probability"))[1].alias("probability")
        scored_df = model.transform(rows).select(*rows.columns, probability)
    return scored_df.withColumn(
        "prediction", metrics.predicted_class(col("probability"))
    )


@dataclass(frozen=True)
class Evaluation:
    """A model spec, its fitted model and all `scored` rows, materialized with `is_test`, `probability` and `prediction`."""

    recipe: ModelSpec
    model: PipelineModel | None
    scored: DataFrame

    def held_out(self) -> DataFrame:
        """Return the test set with the `label` and `score` columns that the metrics expect."""
        columns = col(self.recipe.label).alias("label"), col("probability").alias(
            "score"
        )
        return self.scored.filter("is_test").select(*columns)

    def coefficients(self) -> DataFrame:
        """Return a linear model's intercept and the coefficient of each scaled feature."""
        features = self.recipe.features
        weights = [0.0, *(None for _ in features)]
        if self.model is not None:
            weights = [
                self.model.stages[-1].intercept,
                *self.model.stages[-1].coefficients.toArray().tolist(),
            ]
        terms = zip(["intercept", *features], weights)
        return create_small_dataframe(
            self.scored.sparkSession, terms, "term string, weight double"
        )

    def reports(self) -> dict[str, DataFrame]:
        """Return all test set reports, keyed by name."""
        reports = build_score_reports(
            self.held_out(), class_names=self.recipe.class_names
        )
        if isinstance(self.recipe.classifier, RidgeLogistic | LogisticRegression):
            reports["coefficients"] = self.coefficients()
        return reports


def train_and_evaluate(
    rows: DataFrame,
    recipe: ModelSpec,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    scale_on: Literal["all", "train"] = "all",
) -> Evaluation:
    """Drop rows with a missing label or feature, fit on the training split, and score both splits.

    `rows` is scanned several times. Test labels are never used for fitting, but the scaler does see the test features
    unless `scale_on` is "train".
    """
    if scale_on not in ("all", "train"):
        raise ValueError(f"scale_on must be 'all' or 'train', not {scale_on!r}.")
    complete_df = rows.dropna(subset=[recipe.label, *recipe.features])
    split_df = complete_df.withColumn(
        "is_test", is_held_out(recipe.keys, test_share, seed)
    )
    model = recipe.fit(
        split_df.filter(~col("is_test")),
        scale_from=split_df if scale_on == "all" else None,
    )
    return Evaluation(recipe, model, materialize(score(model, split_df), "scores"))


def score_out_of_fold(
    rows: DataFrame, recipe: ModelSpec, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Return out-of-fold predictions, scoring each row with a model fitted only on the other folds."""
    fold = assign_fold(recipe.keys, num_folds, seed)

    def score_fold(fold_id: int) -> DataFrame:
        return score(
            recipe.fit(rows.filter(fold != fold_id)), rows.filter(fold == fold_id)
        )

    jobs = {
        f"fold {fold_id}": partial(score_fold, fold_id) for fold_id in range(num_folds)
    }
    return union_all(run_concurrently(rows.sparkSession, jobs).values())


def build_score_reports(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    class_names: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Build all reports from a DataFrame of labels and scores, keyed by name. Include `class_names` if provided."""
    distribution = metrics.ScoreDistribution(scored_df, group_cols)
    reports = {
        "class_prediction_error": metrics.class_prediction_error(scored_df, group_cols),
        "classification_report": metrics.classification_report(scored_df, group_cols),
        "roc_curve": distribution.roc_curve(),
        "roc_areas": distribution.roc_areas(),
        "precision_recall_curve": distribution.precision_recall_curve(),
    }
    return {
        name: metrics.with_class_names(report, class_names)
        for name, report in reports.items()
    }


def union_holdout_scores(evaluations: Mapping[str, Evaluation]) -> DataFrame:
    """Union the test labels and scores of several models, with each model's name in the `model` column."""
    return union_with_source_label(
        {name: evaluation.held_out() for name, evaluation in evaluations.items()},
        "model",
    )


def build_class_reports(evaluations: Mapping[str, Evaluation]) -> DataFrame:
    """Return the test set support, prediction counts, precision, recall and F1 for each model and class.

    Only support is reported for a model that could not be fitted.
    """

    def build_report(evaluation: Evaluation) -> DataFrame:
        summary_df = metrics.class_summary(evaluation.held_out())
        is_fitted = lit(evaluation.model is not None)
        metric_cols = {
            name: when(is_fitted, col(name))
            for name in summary_df.drop("label", "support").columns
        }
        return metrics.with_class_names(
            summary_df.withColumns(metric_cols), evaluation.recipe.class_names
        )

    return union_with_source_label(
        {name: build_report(evaluation) for name, evaluation in evaluations.items()},
        "model",
    )


def compare_models(evaluations: Mapping[str, Evaluation]) -> DataFrame:
    """Return one row of test metrics per model. Only row counts are reported for a model that could not be fitted."""
    is_test = col("is_test")
    count_exprs = [
        count("*").alias("total_rows"),
        count_if(~is_test).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
    ]
    counts_by_model = {
        name: evaluation.scored.agg(
            *count_exprs, lit(evaluation.model is not None).alias("is_fitted")
        )
        for name, evaluation in evaluations.items()
    }
    holdout_df = union_holdout_scores(evaluations)
    summary_df = metrics.binary_classification_summary(holdout_df, ["model"])
    distribution = metrics.ScoreDistribution(holdout_df, ["model"])
    roc_auc_df = (
        distribution.roc_areas()
        .filter(col("curve") == "class_1")
        .select("model", col("area").alias("roc_area"))
    )
    return (
        union_with_source_label(counts_by_model, "model")
        .join(summary_df, "model", "left")
        .join(roc_auc_df, "model", "left")
        .join(distribution.average_precision(), "model", "left")
        .withColumns(
            {
                name: when(col("is_fitted"), zeroifnull(name))
                for name in summary_df.columns[1:]
            }
        )
        .withColumn(
            "average_precision", when(isnotnull("roc_area"), col("average_precision"))
        )
        .drop("is_fitted")
    )
