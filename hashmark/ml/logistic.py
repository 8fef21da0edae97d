"""Logistic regression with an L2 penalty defined relative to the summed loss."""

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, transform


class RidgeLogistic(Estimator, HasFeaturesCol, HasLabelCol):
    """Minimises the summed log loss plus `penalty` times half the sum of squared weights."""

    def __init__(
        self,
        penalty: float = 1.0,
        fit_intercept: bool = False,
        tolerance: float = 1e-10,
    ):
        super().__init__()
        self.penalty = penalty
        self.fit_intercept = fit_intercept
        self.tolerance = tolerance

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        features_col = self.getFeaturesCol()
        label_col = self.getLabelCol()
        summary = Summarizer.metrics("count", "min", "max").summary(col(features_col))
        row_count, feature_min, feature_max = dataset.select(summary).first()[0]
        estimator = LogisticRegression(
            featuresCol=features_col,
            labelCol=label_col,
            fitIntercept=self.fit_intercept,
            regParam=self.penalty / row_count,
            standardization=False,
            tol=self.tolerance,
            maxIter=500,
        )
        if (
            not self.fit_intercept
            and (feature_min.toArray() == feature_max.toArray()).any()
        ):
            return estimator.fit(
                _augment_with_negated_rows(dataset, features_col, label_col)
            )
        return estimator.fit(dataset)


def _augment_with_negated_rows(
    dataset: DataFrame, features_col: str, label_col: str
) -> DataFrame:
    """Add a copy of each row with negated features and a flipped label, which leaves the mean loss unchanged.

    MLlib ignores features that are constant in the training data. Without an intercept, these features still need
    a coefficient, and the negated rows give them non-zero variance.
    """
    sign = col("sign")
    signed_df = dataset.select(
        features_col, label_col, explode(lit([1.0, -1.0])).alias("sign")
    )
    return signed_df.select(
        array_to_vector(
            transform(vector_to_array(col(features_col)), lambda x: x * sign)
        ).alias(features_col),
        (0.5 + (col(label_col) - 0.5) * sign).alias(label_col),
    )
