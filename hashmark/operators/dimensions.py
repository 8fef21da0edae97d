"""Dimension tables with one row per play or player, deduplicated from the raw tables.

Duplicate keys are merged by taking the maximum of each column, so an output row can mix values from several raw rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hashmark.conventions import PLAY
from hashmark.functions.roles import height_inches, position_group
from hashmark.functions.situation import game_seconds, quarter_seconds, yards_to_goal
from hashmark.operators.relational import max_aggs

# Pass results that count as an attempt: complete, incomplete and intercepted.
PASS_ATTEMPT_RESULTS = ("C", "I", "IN")
COMPLETE_RESULT = "C"

# Expected points added (EPA) in the feed: total, air, yards after catch (YAC), and air and YAC for completions only.
FEED_EPA_COLUMNS = ["epa", "air_epa", "yac_epa", "comp_air_epa", "comp_yac_epa"]
EPA_COLUMNS = [f"play_{name}" for name in FEED_EPA_COLUMNS]

SITUATION_COLUMNS = """
    quarter game_clock quarter_seconds game_seconds down yards_to_go possession_team yardline_side yardline_number
    yardline_true offense_formation personnel_offense defenders_in_the_box number_of_pass_rushers personnel_defense
    home_score_before_play visitor_score_before_play""".split()
PASS_OUTCOME_COLUMNS = ["pass_length", "pass_result", "yards_after_catch"]
ROSTER_COLUMNS = ["position", "height", "height_inches", "weight"]


def is_pass_attempt() -> Column:
    return col("pass_result").isin(*PASS_ATTEMPT_RESULTS)


def is_penalty_free_down() -> Column:
    """Return a predicate matching plays from scrimmage on which no penalty was called."""
    return (col("down") > 0) & ~col("is_penalty")


def build_play_context(plays_df: DataFrame) -> DataFrame:
    """Return the situation and outcome of each play, including the clock in seconds and the yards to goal."""
    clock = col("game_clock")
    derived_cols = {
        "quarter_seconds": quarter_seconds(clock),
        "game_seconds": game_seconds(col("quarter"), clock),
        "yardline_true": yards_to_goal(
            col("yardline_side"), col("possession_team"), col("yardline_number")
        ),
    }
    aggs = max_aggs([*SITUATION_COLUMNS, *PASS_OUTCOME_COLUMNS, "play_result"])
    return plays_df.withColumns(derived_cols).groupBy(*PLAY).agg(*aggs)


def filter_pass_attempts(plays_df: DataFrame) -> DataFrame:
    """Return penalty-free downs with a pass attempt of any length."""
    return build_play_context(
        plays_df.filter(is_pass_attempt() & is_penalty_free_down())
    )


def filter_downfield_passes(plays_df: DataFrame) -> DataFrame:
    """Return penalty-free passes beyond the line of scrimmage, on any down or conversion attempt."""
    is_downfield = (col("pass_length") > 0) & col("pass_result").isNotNull()
    return build_play_context(plays_df.filter(is_downfield & ~col("is_penalty")))


def run_plays(plays_df: DataFrame) -> DataFrame:
    """Return penalty-free downs where both the pass result and the pass rusher count are null."""
    is_run = col("pass_result").isNull() & col("number_of_pass_rushers").isNull()
    return build_play_context(plays_df.filter(is_run & is_penalty_free_down())).drop(
        *PASS_OUTCOME_COLUMNS
    )


def build_roster(players_df: DataFrame) -> DataFrame:
    """Return each player's position, height, weight and position group."""
    return (
        players_df.withColumns(
            {
                "position": col("position_abbr"),
                "height_inches": height_inches(col("height")),
            }
        )
        .groupBy("nfl_id")
        .agg(*max_aggs(ROSTER_COLUMNS))
        .withColumn("position_group", position_group(col("position")))
    )


def play_epa(play_by_play_df: DataFrame) -> DataFrame:
    """Return the five EPA values for each play in the feed."""
    return play_by_play_df.groupBy(*PLAY).agg(
        *max_aggs(FEED_EPA_COLUMNS, name="play_{}")
    )
