"""Exact classification metrics for a DataFrame with a 0/1 `label` and a `score`, optionally grouped by `group_cols`.

Curves keep every distinct score. Cumulative counts for large curves are computed over range partitions, so no single
task processes the whole curve.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from hashmark.functions.numeric import ratio_or_zero, round_half_up
from hashmark.operators.ordered import with_running_sums
from hashmark.operators.relational import explode_records, build_struct
from hashmark.operators.skew import WINDOW_ROW_LIMIT

DECISION_THRESHOLD = 0.5
CLASSES = (0, 1)
ROC_CURVES = ("class_0", "class_1", "micro")
# Round ROC scores so that a score and one minus its complement compare equal despite floating-point error.
ROC_DECIMAL_PLACES = 9

_NAME_COLUMNS = {
    "actual": "actual_name",
    "predicted": "predicted_name",
    "label": "class_name",
    "curve": "class_name",
}


def predicted_class(score: Column) -> Column:
    return (score > DECISION_THRESHOLD).cast("int")


def class_prediction_error(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the row count for each pair of actual and predicted classes, including zero counts."""
    cells = [
        build_struct(
            actual=actual,
            predicted=predicted,
            row_count=_confusion_count(actual, predicted),
        )
        for actual in CLASSES
        for predicted in CLASSES
    ]
    return _compute_confusion_matrix(scored_df, group_cols).select(
        *group_cols, explode_records(cells)
    )


def classification_report(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return precision, recall, F1 and support for each class. Metrics with a zero denominator are 0."""
    records = [
        build_struct(
            label=label,
            **_class_metrics(label),
            support=_confusion_count(label, 0) + _confusion_count(label, 1),
        )
        for label in CLASSES
    ]
    return _compute_confusion_matrix(scored_df, group_cols).select(
        *group_cols, explode_records(records)
    )


def class_summary(scored_df: DataFrame) -> DataFrame:
    """Return each class's support (including unscored rows), prediction counts, precision, recall and F1."""
    support_aggs = [
        count_if(col("label") == label).alias(f"_{label}_rows") for label in CLASSES
    ]

    def build_summary(label: int) -> Column:
        predicted_counts = {
            f"predicted_{predicted}": _confusion_count(label, predicted)
            for predicted in CLASSES
        }
        return build_struct(
            label=label,
            support=col(f"_{label}_rows"),
            **predicted_counts,
            **_class_metrics(label),
        )

    return scored_df.agg(*_confusion_matrix_aggs(), *support_aggs).select(
        explode_records(map(build_summary, CLASSES))
    )


def with_class_names(
    report_df: DataFrame, class_names: Sequence[str] | None
) -> DataFrame:
    """Add a class name column after each class label column. The name is null for micro and macro averages."""
    if class_names is None:
        return report_df
    label_names = dict(zip(CLASSES, class_names, strict=True))
    columns = []
    for column in report_df.columns:
        columns.append(col(column))
        if column in _NAME_COLUMNS:
            name_map = {
                f"class_{label}" if column == "curve" else label: name
                for label, name in label_names.items()
            }
            cases = [
                when(col(column) == value, name) for value, name in name_map.items()
            ]
            columns.append(coalesce(*cases).alias(_NAME_COLUMNS[column]))
    return report_df.select(*columns)


def binary_classification_summary(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with confusion counts, precision, recall and F1, treating class 1 as positive."""
    counts = {
        "tp": _confusion_count(1, 1),
        "fp": _confusion_count(0, 1),
        "tn": _confusion_count(0, 0),
        "fn": _confusion_count(1, 0),
    }
    return _compute_confusion_matrix(scored_df, group_cols).select(
        *group_cols,
        *[value.alias(name) for name, value in (counts | _class_metrics(1)).items()],
    )


class ScoreDistribution:
    """Label counts per distinct score, accumulated in descending order. All curves and areas derive from them."""

    def __init__(self, scored_df: DataFrame, group_cols: Sequence[str] = ()):
        self._by = list(group_cols)
        self._curve = [*group_cols, "curve"]
        # The micro-averaged curve is the longest, with up to two points per row.
        self._may_be_long = 2 * scored_df.count() > WINDOW_ROW_LIMIT.of(scored_df)
        score = col("score")
        ones = col("ones")
        zeros = col("zeros")
        score_counts_df = (
            _drop_null_labels_and_scores(scored_df)
            .groupBy(*group_cols, "score")
            .agg(
                count_if(col("label") == 1).alias("ones"),
                count_if(col("label") == 0).alias("zeros"),
            )
        )
        class_1_fields = {
            "threshold": round_half_up(score, ROC_DECIMAL_PLACES),
            "positives": ones,
            "negatives": zeros,
        }
        class_0_fields = {
            "threshold": round_half_up(1 - score, ROC_DECIMAL_PLACES),
            "positives": zeros,
            "negatives": ones,
        }
        curve_records = [
            build_struct(curve="class_0", **class_0_fields),
            build_struct(curve="class_1", **class_1_fields),
            build_struct(curve="micro", **class_0_fields),
            build_struct(curve="micro", **class_1_fields),
            build_struct(curve="precision", **(class_1_fields | {"threshold": score})),
        ]
        points_df = (
            score_counts_df.select(*group_cols, explode_records(curve_records))
            .groupBy(*self._curve, "threshold")
            .agg(
                F.sum("positives").alias("positives"),
                F.sum("negatives").alias("negatives"),
            )
            .withColumns({"descending": -col("threshold"), "points": lit(1)})
        )
        self._points = self._with_sums(
            points_df, ["points", "positives", "negatives"]
        ).withColumnsRenamed(
            {
                "running_points": "point",
                "running_positives": "tp",
                "running_negatives": "fp",
            }
        )

    def roc_curve(self) -> DataFrame:
        """Return the points of the per-class and micro-averaged (`micro`) ROC curves, excluding the origin."""
        return self._points.filter(col("curve").isin(*ROC_CURVES)).select(
            *self._by,
            *["curve", "point", "threshold", "tp", "fp"],
            try_divide("tp", "total_positives").alias("tpr"),
            try_divide("fp", "total_negatives").alias("fpr"),
        )

    def roc_areas(self) -> DataFrame:
        """Return each ROC curve's AUC and the mean over classes (`macro`). AUC is null if either class is missing."""
        concordant_pairs = col("negatives") * (col("tp") - col("positives") / 2)
        auc_term = try_divide(
            concordant_pairs,
            col("total_positives").cast("double") * col("total_negatives"),
        )
        areas = {
            curve: F.sum(when(col("curve") == curve, auc_term)) for curve in ROC_CURVES
        }
        areas["macro"] = (areas["class_0"] + areas["class_1"]) / 2
        auc_df = self._points.groupBy(*self._by).agg(
            *[area.alias(curve) for curve, area in areas.items()]
        )
        return auc_df.unpivot(self._by, list(areas), "curve", "area")

    def average_precision(self) -> DataFrame:
        """Sum each point's precision weighted by its increase in recall. This differs from the trapezoidal area."""
        return (
            self._precision_points()
            .groupBy(*self._by)
            .agg(F.sum("gain").alias("average_precision"))
        )

    def precision_recall_curve(self) -> DataFrame:
        """Return class 1 precision and recall at every distinct score, with the average precision on each row."""
        points_df = self._with_sums(
            self._precision_points().fillna({"gain": 0.0}), ["gain"]
        )
        avg_precision = when(isnotnull("recall"), col("total_gain")).alias(
            "average_precision"
        )
        return points_df.select(
            *self._by, "point", "threshold", "precision", "recall", avg_precision
        )

    def _precision_points(self) -> DataFrame:
        precision = col("tp") / (col("tp") + col("fp"))
        return self._points.filter(col("curve") == "precision").withColumns(
            {
                "precision": precision,
                "recall": try_divide("tp", "total_positives"),
                "gain": precision * try_divide("positives", "total_positives"),
            }
        )

    def _with_sums(self, points_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return with_running_sums(
            points_df, self._curve, ["descending"], columns, self._may_be_long
        )


def _drop_null_labels_and_scores(scored_df: DataFrame) -> DataFrame:
    return scored_df.dropna(subset=["label", "score"])


def _compute_confusion_matrix(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return (
        _drop_null_labels_and_scores(scored_df)
        .groupBy(*group_cols)
        .agg(*_confusion_matrix_aggs())
    )


def _confusion_matrix_aggs() -> list[Column]:
    label = col("label")
    prediction = predicted_class(col("score"))
    return [
        count_if((label == actual) & (prediction == predicted)).alias(
            f"_{actual}_as_{predicted}"
        )
        for actual in CLASSES
        for predicted in CLASSES
    ]


def _confusion_count(actual: int, predicted: int) -> Column:
    return col(f"_{actual}_as_{predicted}")


def _class_metrics(label: int) -> dict[str, Column]:
    tp = _confusion_count(label, label)
    predicted_count = tp + _confusion_count(1 - label, label)
    support = tp + _confusion_count(label, 1 - label)
    return {
        "precision": ratio_or_zero(tp, predicted_count),
        "recall": ratio_or_zero(tp, support),
        "f1": ratio_or_zero(2 * tp, predicted_count + support),
    }
