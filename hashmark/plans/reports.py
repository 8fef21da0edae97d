"""Aggregate reports by passer, receiver, defender and field location, built on the pass datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    rank,
    sqrt,
    try_divide,
    zeroifnull,
)

from hashmark.conventions import PLAY
from hashmark.functions.motion import Vector
from hashmark.functions.numeric import round_half_up
from hashmark.operators.relational import max_aggs
from hashmark.plans.passes import predicted_arrival


def passer_pressure_splits(features: DataFrame) -> DataFrame:
    """Aggregate `expected_completion` by passer and whether a defender was within two yards at the throw."""
    return features.groupBy(
        "qb_nfl_id", (col("pass_rushers_2yd") > 0).alias("pressured")
    ).agg(
        *_completion_aggs(),
        avg("play_epa").alias("mean_epa"),
        avg("time_to_pass").alias("mean_time_to_pass"),
        avg("throw_distance").alias("mean_throw_distance"),
    )


def completion_over_expected(scored: DataFrame) -> DataFrame:
    """Compare each passer's completion rate with the mean predicted `probability` of the same throws."""
    return (
        scored.filter(col("qb_nfl_id").isNotNull())
        .groupBy("qb_nfl_id")
        .agg(*_completion_aggs(), avg("probability").alias("expected_rate"))
        .withColumn("over_expected", col("completion_rate") - col("expected_rate"))
    )


def landing_cell_completion(features: DataFrame) -> DataFrame:
    """Aggregate completion rate, EPA and coverage from `expected_completion` by one-yard arrival cell."""
    cell_keys = ["arrived_x", "arrived_y"]
    return (
        features.dropna(subset=cell_keys)
        .groupBy(*cell_keys)
        .agg(
            *_completion_aggs(),
            avg("play_epa").alias("mean_epa"),
            avg("closest_pass_defender_distance").alias("mean_defender_distance"),
        )
    )


def receiver_target_ranking(passes: DataFrame) -> DataFrame:
    """Rank receivers within each season by total EPA when targeted. Tied targets are each credited with the play.

    The window input is one row per rostered player and season, regardless of the number of passes.
    """
    totals = (
        passes.filter(col("targeted_receiver_flag") == 1)
        .groupBy("season", "nfl_id")
        .agg(
            F.max("display_name").alias("display_name"),
            *_completion_aggs(names=("targets", "catches", "catch_rate")),
            avg("arrived_ball_x_rel").alias("mean_depth"),
            round_half_up(zeroifnull(F.sum("play_epa")), 6).alias("total_epa"),
        )
    )
    season_window = Window.partitionBy("season").orderBy(desc("total_epa"))
    return totals.withColumn("epa_rank", rank().over(season_window).cast("bigint"))


def defender_coverage_summary(matchups: DataFrame) -> DataFrame:
    """Summarise coverage per defender from `relative_speed`.

    Outcomes are counted once per play; separation and speed difference are averaged over matchups.
    """
    measures = {
        "separation": Vector(col("diff_arrived_x_rel"), col("diff_arrived_y")).length(),
        "speed_gap": col("diff_arrived_speed"),
    }
    per_play = matchups.groupBy(*PLAY, "def_nfl_id").agg(
        count("*").alias("matchups"),
        *max_aggs(["pass_complete_flag", "play_epa"]),
        *[F.sum(value).alias(f"{name}_sum") for name, value in measures.items()],
        *[count(value).alias(f"{name}_count") for name, value in measures.items()],
    )
    return per_play.groupBy("def_nfl_id").agg(
        F.sum("matchups").alias("matchups"),
        count("*").alias("play_count"),
        F.sum("pass_complete_flag").alias("completions_allowed"),
        F.sum("play_epa").alias("epa_allowed"),
        *[
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                f"mean_{name}"
            )
            for name in measures
        ],
    )


def arrival_prediction_error(
    passes: DataFrame, accel_factors: Sequence[float] = (0.0, 0.5, 1.0)
) -> DataFrame:
    """Compute the error of predicted arrival positions per position group and acceleration factor."""
    error = col("error")
    return (
        passes.withColumn(
            "accel_factor", explode(lit([float(factor) for factor in accel_factors]))
        )
        .withColumn(
            "error",
            predicted_arrival(col("accel_factor"))
            .towards(Vector.named("arrived_"))
            .length(),
        )
        .filter(error.isNotNull())
        .groupBy("position_group", "accel_factor")
        .agg(
            count("*").alias("player_rows"),
            avg(error).alias("mean_error"),
            sqrt(avg(error * error)).alias("rms_error"),
            F.max(error).alias("max_error"),
        )
    )


def _completion_aggs(
    names: Sequence[str] = ("attempts", "completions", "completion_rate")
) -> list[Column]:
    aggregates = [count("*"), F.sum("pass_complete_flag"), avg("pass_complete_flag")]
    return [
        aggregate.alias(name) for aggregate, name in zip(aggregates, names, strict=True)
    ]
