"""Pass completion classifiers: five using receiver geometry, and one using throw, pressure and coverage features."""

from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import asinh, avg, col, lit, try_divide, zeroifnull

from hashmark.conventions import PLAY
from hashmark.ml.ablation import cross_validated_losses
from hashmark.ml.boosting import AdaBoost, GradientBoosting, NewtonBoosting
from hashmark.ml.forest import RandomForest
from hashmark.ml.harness import (
    Evaluation,
    ModelSpec,
    score_out_of_fold,
    train_and_evaluate,
)
from hashmark.ml.logistic import RidgeLogistic
from hashmark.ml.scaling import SCALING_METHODS, Scaler
from hashmark.operators.relational import union_with_source_label
from hashmark.plans.receivers import find_route_runners, receiver_geometry
from hashmark.session import run_concurrently
from hashmark.sources.tables import RawTables

LABEL = "pass_complete_flag"
GEOMETRY_FEATURES = [
    "yardline_true",
    "snap_y_diff",
    "pass_x_diff",
    "pass_coord_area",
    "pass_time",
]
FORMATION_FEATURES = ["snap_y_diff", "pass_x_diff", "pass_coord_area"]
CLASS_NAMES = ("not-complete", "complete")

# Receiver geometry classifiers: model name -> (scaling method, estimator class).
GEOMETRY_MODELS = {
    "logistic": ("standard", RidgeLogistic),
    "random_forest": ("maxabs", RandomForest),
    "adaboost": ("minmax", AdaBoost),
    "gradient_boosting": ("maxabs", GradientBoosting),
    "newton_boosting": ("standard", NewtonBoosting),
}

# Throw difficulty features from `expected_completion`. EPA is excluded to avoid target leakage.
DIFFICULTY_FEATURES = """
    time_to_pass qb_pass_speed throw_distance arrived_endline_distance arrived_sideline_distance yardline_true
    closest_pass_rusher_distance closest_pass_defender_distance closest_pred_pass_defender_distance
    pass_rushers_1yd pass_rushers_2yd pass_rushers_3yd pass_defenders_2yd pass_defenders_4yd pass_defenders_5yd
""".split()
DIFFICULTY_PENALTY = 10.0
MIN_PROBABILITY = 1e-6


def select_model_plays(geometry: DataFrame) -> DataFrame:
    """Select the key, label and features from `receiver_geometry`, dropping rows with missing features."""
    # Hull area is never null, and a null check on it would make Spark compute every hull twice.
    nullable_features = [
        name for name in GEOMETRY_FEATURES if name != "pass_coord_area"
    ]
    return geometry.select(*PLAY, LABEL, *GEOMETRY_FEATURES).dropna(
        subset=nullable_features
    )


def build_model_plays(tables: RawTables) -> DataFrame:
    """Build the input dataset for the geometry models from the raw tables."""
    return select_model_plays(receiver_geometry(find_route_runners(tables)))


def scaled_features(plays: DataFrame) -> DataFrame:
    """Return one row of scaled features per play and scaling method, fitting each scaler on all plays."""
    assembled = VectorAssembler(
        inputCols=GEOMETRY_FEATURES, outputCol="features"
    ).transform(plays)
    scaled_values = vector_to_array(col("scaled"))
    feature_columns = [
        scaled_values[index].alias(name) for index, name in enumerate(GEOMETRY_FEATURES)
    ]
    scaled_by_method = {
        method: Scaler(method).fit(assembled).transform(assembled)
        for method in SCALING_METHODS
    }
    return union_with_source_label(scaled_by_method, "scaler").select(
        *PLAY, "scaler", LABEL, *feature_columns
    )


def build_geometry_model_spec(model_name: str, **hyperparams: int) -> ModelSpec:
    """Build the spec for one of `GEOMETRY_MODELS`, passing `hyperparams` (e.g. `min_leaf`) to its estimator."""
    scaling_method, estimator_cls = GEOMETRY_MODELS[model_name]
    return ModelSpec(
        PLAY,
        LABEL,
        GEOMETRY_FEATURES,
        estimator_cls(**hyperparams),
        Scaler(scaling_method),
        CLASS_NAMES,
    )


def evaluate_geometry_models(plays: DataFrame) -> dict[str, Evaluation]:
    """Train all five classifiers concurrently and evaluate them on the same holdout set."""
    jobs = {
        name: partial(train_and_evaluate, plays, build_geometry_model_spec(name))
        for name in GEOMETRY_MODELS
    }
    return run_concurrently(plays.sparkSession, jobs)


def geometry_ablation(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute the logistic classifier's log loss without each feature, and without all three formation features.

    Uses leave-one-week-out cross-validation. `loss_ratio` is relative to the baseline model with all features.
    """
    standard_scaled = scaled_features(plays).filter(col("scaler") == "standard")
    plays_with_week = standard_scaled.join(
        games.select("game_id", "week"), "game_id", "left"
    )
    ablations = {
        "none": [],
        **{name: [name] for name in GEOMETRY_FEATURES},
        "geometry": FORMATION_FEATURES,
    }
    losses = cross_validated_losses(
        plays_with_week, LABEL, GEOMETRY_FEATURES, "week", ablations
    )
    loss_ratio = try_divide(
        "log_loss", lit(losses.filter(col("left_out") == "none").first().log_loss)
    )
    return losses.withColumnRenamed("scored", "scored_plays").withColumn(
        "loss_ratio", loss_ratio
    )


def predict_completion_probabilities(features: DataFrame) -> DataFrame:
    """Predict an out-of-fold completion probability for each `expected_completion` pass using logistic regression.

    Features are log-scaled with asinh, which gives more weight to differences near the ball and dampens sensor
    spikes. Missing values are imputed with the mean. `features` is evaluated several times.
    """
    log_scaled = features.withColumns(
        {name: asinh(name) for name in DIFFICULTY_FEATURES}
    )
    means = (
        log_scaled.agg(
            *[zeroifnull(avg(name)).alias(name) for name in DIFFICULTY_FEATURES]
        )
        .first()
        .asDict()
    )
    classifier = RidgeLogistic(DIFFICULTY_PENALTY, fit_intercept=True, tolerance=1e-6)
    spec = ModelSpec(
        ["gameplay_id"], LABEL, DIFFICULTY_FEATURES, classifier, Scaler("standard")
    )
    smoothed_probability = MIN_PROBABILITY + (1 - 2 * MIN_PROBABILITY) * col(
        "probability"
    )
    predictions = score_out_of_fold(log_scaled.fillna(means), spec)
    return predictions.select(
        "gameplay_id", "qb_nfl_id", LABEL, smoothed_probability.alias("probability")
    )


def home_win_forecasts(play_by_play: DataFrame, games: DataFrame) -> DataFrame:
    """Return each play-by-play row's home win probability as `score`, and whether the home team won as `label`."""
    results = games.select(
        "game_id", (col("home_score") > col("visitor_score")).cast("int").alias("label")
    )
    forecasts = play_by_play.select("game_id", col("home_wp").alias("score"))
    return (
        forecasts.filter("score IS NOT NULL")
        .join(results.filter("label IS NOT NULL"), "game_id")
        .drop("game_id")
    )
