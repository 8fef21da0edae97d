"""The run play dataset and its per-play features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, struct, when

from hashmark.conventions import PHASE_TAGS, PLAY, RUN_PHASES
from hashmark.functions.motion import Vector, seconds_between, distance_yards
from hashmark.operators.dimensions import run_plays
from hashmark.operators.relational import max_aggs
from hashmark.plans.lineups import build_lineups, is_on_side, side_of_ball
from hashmark.sources.tables import RawTables


def runs_enhanced(tables: RawTables, coherent: bool = False) -> DataFrame:
    """Return player and ball state at the snap, handoff and tackle of every run play (90 columns).

    Runs that end without a tackle, such as touchdowns, are excluded.
    """
    phases = {phase: PHASE_TAGS[phase] for phase in RUN_PHASES}
    return build_lineups(
        tables, run_plays(tables.plays), phases, "event_id", coherent=coherent
    )


def ball_carriers(runs: DataFrame, radius: int = 3) -> DataFrame:
    """Return one row per run with the ball carrier, the tackler and defender proximity at the handoff.

    The carrier is the offensive player nearest to the ball at the handoff, and the tackler is the defender nearest
    to it at the tackle. Ties are broken by the lowest player id.
    """
    distances = {
        f"{phase}_distance": distance_yards(
            Vector.named(f"{phase}_"), Vector.named(f"{phase}_ball_")
        )
        for phase in ("handoff", "tackled")
    }
    carrier_key = _distance_sort_key("offense", "handoff_distance")
    tackler_key = _distance_sort_key("defense", "tackled_distance")
    defender_distance = when(is_on_side("defense"), col("handoff_distance"))
    return (
        runs.withColumns({"player_side": side_of_ball(), **distances})
        .groupBy(*PLAY)
        .agg(
            min_by("nfl_id", carrier_key).alias("carrier_nfl_id"),
            min_by("nfl_id", tackler_key).alias("tackler_nfl_id"),
            min_by("handoff_speed", carrier_key).alias("carrier_speed"),
            min_by(
                seconds_between(col("handoff_frame"), col("tackled_frame")), carrier_key
            ).alias("time_to_tackle"),
            F.min(defender_distance).alias("closest_defender_distance"),
            count_if(defender_distance < radius).alias(f"defenders_{radius}yd"),
            *max_aggs(["play_result", "play_epa"]),
        )
    )


def _distance_sort_key(side: str, distance_col: str) -> Column:
    """Build a (distance, id) sort key for players on `side` with a distance. Others get null, which `min_by` skips."""
    return when(
        is_on_side(side) & col(distance_col).isNotNull(), struct(distance_col, "nfl_id")
    )
