"""Operators for sensor readings: player and ball filters, deduplication and kinematics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hashmark.conventions import BALL_NAME, FRAME, TRAJECTORY
from hashmark.functions.motion import Vector, acceleration, velocity
from hashmark.operators.ordered import with_lag_columns
from hashmark.operators.relational import min_aggs
from hashmark.operators.skew import apply_by_play_size, repartition_by_row_limit

# Trajectories are ordered by frame; the other columns are deterministic tiebreakers for duplicate frames.
READING_ORDER = [
    "frame_id",
    "time",
    "x",
    "y",
    "speed",
    "direction",
    "event",
    "team",
    "display_name",
    "jersey_number",
]

KINEMATICS_COLUMNS = """
    game_id play_id nfl_id time frame_id team display_name jersey_number event x y speed direction
    velocity_x velocity_y lag_velocity_x lag_velocity_y accel_x accel_y""".split()


def is_ball() -> Column:
    return col("display_name") == BALL_NAME


def is_player() -> Column:
    """Match readings other than the ball's. A null `display_name` matches neither player nor ball."""
    return col("display_name") != BALL_NAME


def is_identified_player() -> Column:
    return is_player() & col("nfl_id").isNotNull()


def kinematics(tracking: DataFrame) -> DataFrame:
    """Return every player reading with its velocity, lagged velocity and acceleration.

    Duplicates are kept. Acceleration assumes consecutive readings are one frame apart, even across gaps.
    """

    def compute_motion(readings: DataFrame, oversized: bool) -> DataFrame:
        # Keep the columns that are constant within a trajectory adjacent to improve shuffle compression.
        players = readings.filter(is_player()).select(*READING_ORDER, *TRAJECTORY)
        return with_motion(
            repartition_by_row_limit(players, oversized), TRAJECTORY, oversized
        )

    return apply_by_play_size(tracking, compute_motion).select(*KINEMATICS_COLUMNS)


def with_motion(
    readings: DataFrame, trajectory_keys: Sequence[str], oversized: bool
) -> DataFrame:
    """Add velocity, lagged velocity and acceleration within each trajectory identified by `trajectory_keys`."""
    # Lag speed and direction rather than velocity, so the trigonometry only runs on rows that pass later filters.
    lagged = with_lag_columns(
        readings, trajectory_keys, READING_ORDER, ["speed", "direction"], oversized
    )
    velocities = with_velocity(with_velocity(lagged), prefix="lag_")
    current = Vector.named("velocity_")
    previous = Vector.named("lag_velocity_")
    return velocities.withColumns(
        {
            "accel_x": acceleration(current.x, previous.x),
            "accel_y": acceleration(current.y, previous.y),
        }
    )


def with_velocity(readings: DataFrame, prefix: str = "") -> DataFrame:
    """Add `velocity_x` and `velocity_y` from `speed` and `direction`. `prefix` applies to all four column names."""
    vector = velocity(col(f"{prefix}speed"), col(f"{prefix}direction"))
    return readings.withColumns(
        {f"{prefix}velocity_x": vector.x, f"{prefix}velocity_y": vector.y}
    )


def get_ball_positions(tracking: DataFrame) -> DataFrame:
    """Return the ball's position per frame with a ball reading, taking the minimum x and y across duplicates."""
    return (
        tracking.filter(is_ball())
        .groupBy(*FRAME)
        .agg(*min_aggs(["x", "y"], name="ball_{}"))
    )


def deduplicate_player_frames(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per identified player and frame, taking each column's minimum across duplicates."""
    return (
        readings.filter(is_identified_player())
        .groupBy(*FRAME, "nfl_id")
        .agg(*min_aggs(columns))
    )
