"""The two pass datasets, each with one row per player and pass.

They share column names but are not interchangeable:

|                     | `passes_enhanced`                  | `pass_base`                  |
|---------------------|------------------------------------|------------------------------|
| Plays               | every pass attempt                 | downfield passes             |
| `arrived_*`         | the outcome tag                    | the `pass_arrived` tag       |
| Direction of attack | the quarterback's heading at snap  | the ball's drop-back         |
| Origin of `*_x_rel` | the ball at the snap               | the ball in the same phase   |
| Used by             | completion features and matchups   | the receiver study           |
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hashmark.conventions import PASS_PHASES, PHASE_TAGS, PLAY
from hashmark.functions import orientation
from hashmark.functions.motion import (
    Vector,
    extrapolate,
    positive_heading,
    seconds_between,
    signed_heading,
    distance_yards,
)
from hashmark.functions.numeric import to_indicator
from hashmark.functions.roles import position_group
from hashmark.functions.situation import personnel_type
from hashmark.operators.dimensions import (
    COMPLETE_RESULT,
    filter_downfield_passes,
    filter_pass_attempts,
)
from hashmark.plans.lineups import build_lineups, is_on_side, side_of_ball
from hashmark.sources.tables import RawTables

ATTEMPT_PHASES = {phase: PHASE_TAGS[phase] for phase in PASS_PHASES}
DOWNFIELD_PHASES = {**ATTEMPT_PHASES, "arrived": PHASE_TAGS["reached"]}


def pass_snapshots(tables: RawTables, coherent: bool = False) -> DataFrame:
    """Return player and ball state at the snap, throw and outcome of every pass attempt (93 columns)."""
    return build_lineups(
        tables,
        filter_pass_attempts(tables.plays),
        ATTEMPT_PHASES,
        "gameplay_id",
        coherent=coherent,
    )


def passes_enhanced(
    tables: RawTables,
    *,
    coherent: bool = False,
    accel_factor: float = 1.0,
    wrap: bool = False,
) -> DataFrame:
    """Build the main pass dataset (132 columns) with throw metrics, normalised direction and target flags.

    The defaults match the dataset's established definitions. `coherent=True` takes each snapshot from one reading,
    `accel_factor=0.5` predicts arrival assuming constant acceleration, and `wrap=True` maps a heading of 180 to 0.
    """
    passes = with_throw_measures(
        with_roles(pass_snapshots(tables, coherent)), accel_factor
    )
    return with_target_flags(with_side_minimums(orient_by_quarterback(passes, wrap)))


def build_downfield_lineups(
    tables: RawTables, *, motion: bool = True, coherent: bool = False
) -> DataFrame:
    """Build one row per player and downfield pass, with player roles and the direction of attack."""
    lineups = build_lineups(
        tables,
        filter_downfield_passes(tables.plays),
        DOWNFIELD_PHASES,
        "event_id",
        motion,
        coherent,
    )
    direction = orientation.attack_direction_from_drop_back(
        col("snap_ball_x"), col("pass_ball_x")
    )
    return with_roles(lineups.withColumn("play_direction_multiplier", direction))


def pass_base(
    tables: RawTables, *, coherent: bool = False, accel_factor: float = 1.0
) -> DataFrame:
    """Build the pass dataset for the receiver study (118 columns).

    Plays do not require a quarterback. See `passes_enhanced` for the options.
    """
    direction = col("play_direction_multiplier")
    relative_cols = {
        f"{phase}_x_rel": orientation.yards_downfield(
            col(f"{phase}_x"), col(f"{phase}_ball_x"), direction
        )
        for phase in PASS_PHASES
    }
    relative_cols["arrived_endline_distance"] = orientation.endline_distance(
        col("arrived_ball_x"), direction
    )
    passes = with_throw_measures(
        build_downfield_lineups(tables, coherent=coherent), accel_factor
    )
    return with_side_minimums(passes.withColumns(relative_cols))


def with_roles(lineups: DataFrame) -> DataFrame:
    """Add each player's side and position group, and the play's personnel type and completion flag."""
    return lineups.withColumns(
        {
            "player_side": side_of_ball(),
            "position_group": position_group(col("position")),
            "personnel_offense_type": personnel_type(col("personnel_offense")),
            "pass_complete_flag": to_indicator(col("pass_result") == COMPLETE_RESULT),
        }
    )


def predicted_arrival(accel_factor: Column | float) -> Vector:
    """Extrapolate a player's position at ball arrival from their motion at the throw."""
    air_time = col("pass_air_time")
    at_throw = zip(
        Vector.named("pass_"),
        Vector.named("pass_velocity_"),
        Vector.named("pass_accel_"),
    )
    return Vector(
        *[
            extrapolate(position, velocity, accel, air_time, accel_factor)
            for position, velocity, accel in at_throw
        ]
    )


def with_throw_measures(lineups: DataFrame, accel_factor: float = 1.0) -> DataFrame:
    """Add the throw's timing, distance and heading, and each player's actual and predicted distance to the ball."""
    frames = {phase: col(f"{phase}_frame") for phase in PASS_PHASES}
    ball = {phase: Vector.named(f"{phase}_ball_") for phase in PASS_PHASES}
    observed_cols = {
        "time_to_pass": seconds_between(frames["snap"], frames["pass"]),
        "time_to_arrival": seconds_between(frames["snap"], frames["arrived"]),
        "pass_air_time": seconds_between(frames["pass"], frames["arrived"]),
        **{
            f"{phase}_ball_distance": distance_yards(
                Vector.named(f"{phase}_"), ball[phase]
            )
            for phase in PASS_PHASES
        },
        "throw_distance": distance_yards(ball["pass"], ball["arrived"]),
        "throw_direction_raw": signed_heading(ball["pass"], ball["arrived"]),
        "arrived_sideline_distance": orientation.sideline_distance(ball["arrived"].y),
    }
    predicted_position = Vector(*map(F.round, predicted_arrival(accel_factor)))
    return lineups.withColumns(observed_cols).withColumns(
        {
            "throw_direction": positive_heading(col("throw_direction_raw")),
            "arrived_pred_x": predicted_position.x,
            "arrived_pred_y": predicted_position.y,
            "arrived_pred_ball_distance": distance_yards(
                predicted_position, ball["arrived"]
            ),
        }
    )


def orient_by_quarterback(lineups: DataFrame, wrap: bool = False) -> DataFrame:
    """Normalise positions and motion to the direction of attack inferred from the quarterback's heading.

    Plays with no inferred direction are dropped. If two quarterbacks conflict, the attack is towards x = 120.
    """
    qb_direction = orientation.attack_direction_from_quarterback(
        col("position"), col("snap_direction")
    )
    with_direction = lineups.withColumns(
        {
            "qb_direction_multiplier": qb_direction,
            "play_direction_multiplier": F.max(qb_direction).over(
                Window.partitionBy(*PLAY)
            ),
        }
    )
    direction = col("play_direction_multiplier")
    scrimmage_x = col("snap_ball_x")
    position_cols = [
        *(f"{phase}_x" for phase in PASS_PHASES),
        "pass_ball_x",
        "arrived_ball_x",
    ]
    motion_cols = [
        f"{phase}_{vector}_x"
        for vector in ("velocity", "accel")
        for phase in PASS_PHASES
    ]
    heading_cols = [f"{phase}_direction" for phase in PASS_PHASES]
    return with_direction.filter(direction.isNotNull()).withColumns(
        {
            **{
                f"{name}_rel": orientation.yards_downfield(
                    col(name), scrimmage_x, direction
                )
                for name in position_cols
            },
            **{f"{name}_rel": col(name) * direction for name in motion_cols},
            **{
                f"{name}_rel": orientation.oriented_heading(col(name), direction, wrap)
                for name in heading_cols
            },
            "arrived_endline_distance": orientation.endline_distance(
                col("arrived_ball_x"), direction
            ),
        }
    )


def with_side_minimums(passes: DataFrame) -> DataFrame:
    """Add the minimum player-to-ball distances per play and side."""
    side_window = Window.partitionBy(*PLAY, "player_side")
    distance_cols = [
        "pass_ball_distance",
        "arrived_ball_distance",
        "arrived_pred_ball_distance",
    ]
    return passes.withColumns(
        {f"min_{name}": F.min(name).over(side_window) for name in distance_cols}
    )


def with_target_flags(passes: DataFrame) -> DataFrame:
    """Flag each side's nearest player to the ball at arrival, regardless of position. All tied players are flagged."""
    is_nearest = col("arrived_ball_distance") == col("min_arrived_ball_distance")
    return passes.withColumns(
        {
            "targeted_receiver_flag": to_indicator(is_nearest & is_on_side("offense")),
            "targeted_defender_flag": to_indicator(is_nearest & is_on_side("defense")),
        }
    )
