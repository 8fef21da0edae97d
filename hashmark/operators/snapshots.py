"""Snapshots of player and ball state at the tagged events of a play.

When an event tag repeats, each column is aggregated to its minimum independently, so a snapshot can mix values from
several readings. With `coherent`, all values come from the phase's first reading instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    min_by,
    struct,
    when,
)

from hashmark.conventions import PHASE_TAGS, PLAY, TRAJECTORY
from hashmark.functions.text import categorize
from hashmark.operators.relational import min_aggs
from hashmark.operators.skew import (
    apply_by_play_size,
    with_hash_join_hint,
    join_lookup,
    repartition_by_play,
)
from hashmark.operators.tracking import (
    READING_ORDER,
    is_ball,
    is_identified_player,
    with_motion,
)

Phases = Mapping[str, Sequence[str]]

IDENTITY_COLUMNS = ["jersey_number", "display_name", "team"]
SENSOR_COLUMNS = ["time", "frame", "x", "y", "speed", "direction"]
STATE_COLUMNS = [*SENSOR_COLUMNS, "velocity_x", "velocity_y", "accel_x", "accel_y"]


def is_tagged(phases: Phases = PHASE_TAGS) -> Column:
    return col("event").isin([tag for tags in phases.values() for tag in tags])


def phase_name(phases: Phases = PHASE_TAGS) -> Column:
    return categorize(col("event"), phases)


def build_event_snapshots(
    tracking: DataFrame, phases: Phases = PHASE_TAGS, coherent: bool = False
) -> DataFrame:
    """Return one row per play, player and phase, with the player's identity, state and `tagged_rows` count."""

    def build_snapshots(readings: DataFrame, oversized: bool) -> DataFrame:
        partitioned = repartition_by_play(
            _prune_untagged_fields(readings.filter(is_identified_player())), oversized
        )
        tagged = _get_tagged_readings(partitioned, phases, True, oversized)
        return _deduplicate_readings(
            tagged, [*TRAJECTORY, "phase"], STATE_COLUMNS, coherent
        )

    return apply_by_play_size(tracking, build_snapshots)


def build_wide_snapshots(
    tracking: DataFrame,
    plays: DataFrame,
    phases: Phases,
    motion: bool = True,
    coherent: bool = False,
) -> DataFrame:
    """Return one wide row per play in `plays` and player tracked in every phase of that play.

    Each row has the player's identity at the first phase, then `<phase>_<state column>`, then `<phase>_ball_x` and
    `<phase>_ball_y` at the player's frame for that phase. `ball_seen` is true if the ball is in all those frames.

    Player and ball readings share one scan and one shuffle. When `motion` is false, velocity and acceleration are
    omitted, and untagged player readings (90% of the table) are filtered out at the scan.
    """
    state_columns = STATE_COLUMNS if motion else SENSOR_COLUMNS
    pivot_aggs = min_aggs(IDENTITY_COLUMNS, where=f"phase = '{next(iter(phases))}'")
    for phase in phases:
        pivot_aggs += min_aggs(
            state_columns, name=f"{phase}_{{}}", where=f"phase = '{phase}'"
        )
    for phase in phases:
        for name in ("ball_x", "ball_y", "ball_seen"):
            pivot_aggs.append(
                expr(
                    f"min_by({name}, frame) FILTER (WHERE phase = '{phase}') AS {phase}_{name}"
                )
            )

    def pivot_phases(readings: DataFrame, oversized: bool) -> DataFrame:
        pruned = _prune_untagged_fields(
            readings.filter(is_ball() | is_identified_player())
        )
        if oversized:
            play_readings = join_lookup(
                pruned, plays.select(*PLAY).distinct(), PLAY, salted=True
            )
        else:
            # Use a hash join: a sort-merge join would sort by play, and the window would then sort again.
            play_readings = pruned.join(
                with_hash_join_hint(plays.select(*PLAY)), PLAY, "left_semi"
            )
        tagged = _get_tagged_readings(
            repartition_by_play(play_readings, oversized), phases, motion, oversized
        )
        if coherent or oversized:
            # Deduplicate players by phase and the ball by frame, so a frame's size is bounded by its player count.
            is_ball_row = col("is_ball")
            keys = {
                "nfl_id": when(~is_ball_row, col("nfl_id")),
                "ball_frame": when(is_ball_row, col("frame")),
            }
            tagged = _deduplicate_readings(
                tagged.withColumns(keys),
                [*PLAY, *keys, "phase", "is_ball"],
                state_columns,
                coherent,
            )
        return _attach_ball_position(tagged).groupBy(*TRAJECTORY).agg(*pivot_aggs)

    ball_seen_columns = [f"{phase}_ball_seen" for phase in phases]
    return (
        apply_by_play_size(tracking, pivot_phases)
        .dropna(subset=[f"{phase}_frame" for phase in phases])
        .withColumn("ball_seen", expr(" AND ".join(ball_seen_columns)))
        .drop(*ball_seen_columns)
    )


def _prune_untagged_fields(readings: DataFrame) -> DataFrame:
    """Add `is_ball` and null the identity of untagged rows to cut shuffle size; they only supply lagged velocity."""
    return readings.withColumn("is_ball", is_ball()).withColumns(
        {name: when(isnotnull("event"), col(name)) for name in IDENTITY_COLUMNS}
    )


def _get_tagged_readings(
    readings: DataFrame, phases: Phases, motion: bool, oversized: bool
) -> DataFrame:
    """Return all ball readings and the player readings whose event maps to a `phase`."""
    is_ball_row = col("is_ball")
    has_phase_tag = is_tagged(phases)
    enriched = (
        with_motion(readings, [*TRAJECTORY, "is_ball"], oversized)
        if motion
        else readings
    )
    return enriched.filter(is_ball_row | has_phase_tag).withColumns(
        {"phase": when(~is_ball_row, phase_name(phases)), "frame": col("frame_id")}
    )


def _attach_ball_position(readings: DataFrame) -> DataFrame:
    """Add the ball's position to each player row in the same frame, then drop the ball rows."""
    is_ball_row = col("is_ball")
    frame_window = Window.partitionBy(*PLAY, "frame")
    ball_columns = {
        f"ball_{axis}": F.min(when(is_ball_row, col(axis))).over(frame_window)
        for axis in "xy"
    }
    return readings.withColumns(
        {**ball_columns, "ball_seen": bool_or(is_ball_row).over(frame_window)}
    ).filter(~is_ball_row)


def _deduplicate_readings(
    readings: DataFrame,
    keys: Sequence[str],
    state_columns: Sequence[str],
    coherent: bool,
) -> DataFrame:
    columns = [*IDENTITY_COLUMNS, *state_columns]
    row_count = count("*").alias("tagged_rows")
    if not coherent:
        return readings.groupBy(*keys).agg(*min_aggs(columns), row_count)

    # Among exact duplicates, only the first can have nonzero acceleration: the rest follow an identical row.
    tiebreakers = (
        [expr("accel_x = 0 AND accel_y = 0")] if "accel_x" in state_columns else []
    )
    first_reading = min_by(struct(*columns), struct(*READING_ORDER, *tiebreakers))
    return (
        readings.groupBy(*keys)
        .agg(first_reading.alias("first"), row_count)
        .select(*keys, "first.*", "tagged_rows")
    )
