"""Pass attempt queries. Wide datasets are published in full as views, and their most used columns are returned."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.conventions import TRAJECTORY
from hashmark.operators import dimensions
from hashmark.plans import completion, matchups, passes, reports
from hashmark.plans.views import publish
from hashmark.sources.tables import RawTables, read_table

SNAPSHOT_COLUMNS = """
    gameplay_id game_id play_id possession_team yardline_true personnel_offense pass_result season home_team_abbr
    position height_inches nfl_id jersey_number display_name team snap_frame snap_x snap_y snap_direction
    pass_time pass_frame pass_x pass_y pass_speed pass_direction pass_velocity_x pass_velocity_y pass_accel_x
    pass_accel_y arrived_time arrived_frame arrived_x arrived_y arrived_speed arrived_direction arrived_velocity_x
    arrived_accel_x snap_ball_x snap_ball_y pass_ball_x pass_ball_y arrived_ball_x arrived_ball_y play_epa""".split()
ROLE_COLUMNS = [
    "player_side",
    "position_group",
    "personnel_offense_type",
    "pass_complete_flag",
]
THROW_COLUMNS = """
    time_to_pass time_to_arrival pass_air_time snap_ball_distance pass_ball_distance arrived_ball_distance
    throw_distance throw_direction_raw throw_direction arrived_pred_x arrived_pred_y arrived_pred_ball_distance
    arrived_sideline_distance""".split()
ORIENTED_COLUMNS = """
    qb_direction_multiplier play_direction_multiplier snap_x_rel pass_x_rel arrived_x_rel snap_velocity_x_rel
    pass_velocity_x_rel arrived_velocity_x_rel snap_accel_x_rel pass_accel_x_rel arrived_accel_x_rel pass_ball_x_rel
    arrived_ball_x_rel snap_direction_rel pass_direction_rel arrived_direction_rel arrived_endline_distance""".split()
ENHANCED_COLUMNS = """
    gameplay_id game_id play_id yardline_true season position nfl_id display_name snap_frame pass_frame pass_y
    pass_speed pass_direction arrived_y arrived_ball_x arrived_ball_y play_epa player_side position_group
    personnel_offense_type pass_complete_flag time_to_pass pass_air_time pass_ball_distance arrived_ball_distance
    throw_distance throw_direction arrived_pred_ball_distance arrived_sideline_distance play_direction_multiplier
    pass_x_rel arrived_x_rel pass_velocity_x_rel arrived_velocity_x_rel pass_accel_x_rel arrived_accel_x_rel
    pass_direction_rel arrived_direction_rel arrived_endline_distance min_pass_ball_distance
    min_arrived_ball_distance min_arrived_pred_ball_distance targeted_receiver_flag targeted_defender_flag""".split()
MATCHUP_COLUMNS = """
    game_id play_id rec_nfl_id rec_display_name rec_jersey_number rec_pass_speed rec_pass_direction_rel
    rec_arrived_x_rel rec_arrived_y rec_arrived_speed rec_arrived_direction_rel time_to_pass pass_complete_flag
    play_epa play_air_epa play_yac_epa play_comp_air_epa play_comp_yac_epa def_nfl_id def_display_name
    def_jersey_number def_pass_speed def_pass_direction_rel def_arrived_x_rel def_arrived_y def_arrived_speed
    def_arrived_direction_rel""".split()


def pass_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per downfield pass, with its game situation and outcome."""
    return dimensions.filter_downfield_passes(read_table(spark, folder, "plays"))


def pass_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per penalty-free pass attempt, including screens and plays without tracking data."""
    return dimensions.filter_pass_attempts(read_table(spark, folder, "plays"))


def player_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per rostered player, with height in inches and a position group."""
    return dimensions.build_roster(read_table(spark, folder, "players"))


def play_epa(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five expected points added (EPA) values for each play in the play-by-play feed."""
    return dimensions.play_epa(read_table(spark, folder, "play_by_play"))


def pass_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return player and ball state at snap, throw and outcome, joined with play, game, roster and EPA data."""
    return publish(_load_pass_snapshots(spark, folder), "pass_snapshots").select(
        *SNAPSHOT_COLUMNS
    )


def player_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's side and position group per pass attempt, with the play's personnel type and result."""
    return passes.with_roles(_load_pass_snapshots(spark, folder)).select(
        *TRAJECTORY, *ROLE_COLUMNS
    )


def throw_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return throw timing, distance and direction, with each player's actual and predicted distance to the ball."""
    return passes.with_throw_measures(_load_pass_snapshots(spark, folder)).select(
        *TRAJECTORY, *THROW_COLUMNS
    )


def oriented_motion(spark: SparkSession, folder: str) -> DataFrame:
    """Return positions and motion for each pass attempt, relative to the direction of attack."""
    return passes.orient_by_quarterback(_load_pass_snapshots(spark, folder)).select(
        *TRAJECTORY, *ORIENTED_COLUMNS
    )


def passes_enhanced(spark: SparkSession, folder: str) -> DataFrame:
    """Return one direction-normalized row per player and pass attempt, flagging the targeted receiver and defender."""
    return publish(_load_enhanced_passes(spark, folder), "passes_enhanced").select(
        *ENHANCED_COLUMNS
    )


def pressure_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute defender proximity to the ball at the throw and at arrival."""
    return completion.pressure_coverage(_load_enhanced_passes(spark, folder))


def expected_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per pass with passer, target, throw, pressure and coverage features."""
    return completion.expected_completion(_load_enhanced_passes(spark, folder))


def corrected_expected_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Return `expected_completion` with fixes: no mixed readings, halved acceleration, degrees converted to radians."""
    enhanced_df = passes.passes_enhanced(
        RawTables.in_folder(spark, folder), coherent=True, accel_factor=0.5
    )
    return completion.expected_completion(
        enhanced_df, convert_degrees=True, coherent=True
    )


def passer_velocity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the passer's true velocity components parallel and perpendicular to each throw."""
    return completion.passer_velocity_components(expected_completion(spark, folder))


def relative_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the targeted receiver's motion relative to the nearest defender, at the throw and at arrival."""
    matchups_df = publish(
        matchups.relative_speed(_load_enhanced_passes(spark, folder)), "relative_speed"
    )
    return matchups_df.select(
        *MATCHUP_COLUMNS, *[f"diff_{name}" for name in matchups.MEASURE_COLUMNS]
    )


def matchup_heading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the true angle between the headings of the targeted receiver and the defender."""
    return matchups.compute_heading_differences(_load_enhanced_passes(spark, folder))


def arrival_prediction_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compare errors in predicted player positions at pass arrival using full, halved and zero acceleration."""
    return reports.arrival_prediction_error(_load_enhanced_passes(spark, folder))


def passer_pressure_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each passer's results with and without a nearby defender at the throw."""
    return reports.passer_pressure_splits(expected_completion(spark, folder))


def landing_cell_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate completion rate and EPA by pass landing location on a one-yard grid."""
    return reports.landing_cell_completion(expected_completion(spark, folder))


def receiver_target_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank receivers within each season by EPA when targeted."""
    return reports.receiver_target_ranking(_load_enhanced_passes(spark, folder))


def defender_coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each defender's separation from targeted receivers and completions allowed."""
    return reports.defender_coverage_summary(
        matchups.relative_speed(_load_enhanced_passes(spark, folder))
    )


def _load_pass_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return passes.pass_snapshots(RawTables.in_folder(spark, folder))


def _load_enhanced_passes(spark: SparkSession, folder: str) -> DataFrame:
    return passes.passes_enhanced(RawTables.in_folder(spark, folder))
