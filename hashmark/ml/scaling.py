"""Feature scaling as an ML pipeline stage."""

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode

from hashmark.functions.numeric import ratio_or_zero, zero_if_tiny

# Maps each method to its (offset, divisor) SQL aggregates over a feature's `value`.
SCALING_METHODS = {
    "standard": ("avg(value)", "stddev_pop(value)"),
    "minmax": ("min(value)", "max(value) - min(value)"),
    "maxabs": ("0D", "max(abs(value))"),
}


class Scaler(Estimator, HasInputCol, HasOutputCol):
    """Scales each feature of a vector using one of `SCALING_METHODS`, returning 0 where the divisor is 0.

    MLlib's scalers differ: they use the sample standard deviation, and min-max scale a constant feature to 0.5.
    """

    def __init__(
        self,
        method: str = "standard",
        input_col: str = "features",
        output_col: str = "scaled",
    ):
        super().__init__()
        if method not in SCALING_METHODS:
            raise ValueError(
                f"Unknown scaling method {method!r}; choose from {', '.join(SCALING_METHODS)}."
            )
        self.method = method
        self._set(inputCol=input_col, outputCol=output_col)

    def _fit(self, dataset: DataFrame) -> "ScalerModel":
        offset, divisor = map(expr, SCALING_METHODS[self.method])
        values_df = dataset.select(
            posexplode(vector_to_array(col(self.getInputCol()))).alias(
                "feature", "value"
            )
        )
        feature_stats = sorted(
            values_df.groupBy("feature").agg(offset, zero_if_tiny(divisor)).collect()
        )
        return ScalerModel()._set(
            inputCol=self.getInputCol(),
            outputCol=self.getOutputCol(),
            offsets=[row[1] for row in feature_stats],
            divisors=[row[2] for row in feature_stats],
        )


class ScalerModel(
    Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """A fitted `Scaler`."""

    offsets = Param(
        Params._dummy(),
        "offsets",
        "what to subtract from each feature",
        TypeConverters.toListFloat,
    )
    divisors = Param(
        Params._dummy(),
        "divisors",
        "what to divide each feature by",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = vector_to_array(col(self.getInputCol()))
        feature_stats = zip(
            self.getOrDefault(self.offsets), self.getOrDefault(self.divisors)
        )
        scaled = [
            zero_if_tiny(ratio_or_zero(values[index] - offset, lit(divisor)))
            for index, (offset, divisor) in enumerate(feature_stats)
        ]
        return dataset.withColumn(
            self.getOutputCol(), array_to_vector(array(*scaled).cast("array<double>"))
        )
