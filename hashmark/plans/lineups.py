"""Shared base table for the pass and run datasets, with one wide row per player and play."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hashmark.conventions import PLAY
from hashmark.functions.roles import player_side
from hashmark.functions.situation import play_key
from hashmark.operators.dimensions import (
    EPA_COLUMNS,
    ROSTER_COLUMNS,
    play_epa,
    build_roster,
)
from hashmark.operators.relational import select_columns
from hashmark.operators.snapshots import Phases, build_wide_snapshots
from hashmark.sources.tables import RawTables


def build_lineups(
    tables: RawTables,
    plays: DataFrame,
    phases: Phases,
    key_name: str,
    motion: bool = True,
    coherent: bool = False,
) -> DataFrame:
    """Join the player snapshots for `plays` with game, roster and play-by-play EPA data.

    A player is kept only with a snapshot in every phase, a ball reading in each of those frames, a matching game and
    a roster entry. Missing EPA is null. See `build_wide_snapshots` for `motion` and `coherent`.

    No broadcast hints are used: games and plays grow with the data, so Spark picks the join strategy by size. Games
    are joined at the play grain to avoid the skew of sending all of a large game's player rows to one task.
    """
    snapshots = (
        build_wide_snapshots(tables.tracking, plays, phases, motion, coherent)
        .filter("ball_seen")
        .drop("ball_seen")
    )
    play_context = plays.join(tables.games, "game_id")
    lineups = (
        snapshots.join(play_context, PLAY)
        .join(play_epa(tables.play_by_play), PLAY, "left")
        .join(build_roster(tables.players), "nfl_id")
    )
    columns = [
        key_name,
        *play_context.columns,
        *ROSTER_COLUMNS,
        *snapshots.columns[len(PLAY) :],
        *EPA_COLUMNS,
    ]
    return select_columns(
        lineups.withColumn(key_name, play_key(*map(col, PLAY))), columns
    )


def side_of_ball() -> Column:
    """Return the player's side of the ball for a lineup row."""
    return player_side(col("team"), col("possession_team"), col("home_team_abbr"))


def is_on_side(side: str) -> Column:
    return col("player_side") == side
