"""Queries on running plays."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.operators import dimensions
from hashmark.plans import runs
from hashmark.plans.views import publish
from hashmark.sources.tables import RawTables, read_table

RUN_COLUMNS = """
    event_id game_id play_id game_seconds down yards_to_go possession_team yardline_true play_result season
    home_team_abbr position height_inches nfl_id jersey_number display_name team snap_time snap_frame snap_x snap_y
    snap_speed handoff_time handoff_frame handoff_x handoff_y handoff_speed handoff_direction handoff_velocity_x
    handoff_velocity_y handoff_accel_x handoff_accel_y tackled_time tackled_frame tackled_x tackled_y tackled_speed
    snap_ball_x snap_ball_y handoff_ball_x handoff_ball_y tackled_ball_x tackled_ball_y play_epa""".split()


def run_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per penalty-free run, with its situation and result, whether or not it ended in a tackle."""
    return dimensions.run_plays(read_table(spark, folder, "plays"))


def runs_enhanced(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per player and run, with state at snap, handoff and tackle. Publish all 90 columns as a view."""
    return publish(
        runs.runs_enhanced(RawTables.in_folder(spark, folder)), "runs_enhanced"
    ).select(*RUN_COLUMNS)


def run_ball_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per run with features for the ball carrier, tackler and defenders near the handoff."""
    return runs.ball_carriers(runs.runs_enhanced(RawTables.in_folder(spark, folder)))
