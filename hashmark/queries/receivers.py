"""Receiver study queries: the base pass dataset, route runner geometry and chart data."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.conventions import PASS_PHASES, PLAY, TRAJECTORY
from hashmark.jobs.study import run_study
from hashmark.operators.relational import preview
from hashmark.plans import charts, passes, receivers
from hashmark.plans.receivers import COORDINATES
from hashmark.plans.views import publish
from hashmark.sources.catalog import Database
from hashmark.sources.folders import materialize
from hashmark.sources.tables import RawTables

BASE_COLUMNS = """
    event_id game_id play_id down yards_to_go yardline_true nfl_id snap_frame snap_x snap_y snap_speed pass_frame
    pass_x pass_y pass_speed arrived_frame arrived_x arrived_y snap_ball_x pass_ball_x arrived_ball_x arrived_ball_y
    play_epa play_comp_air_epa play_comp_yac_epa player_side position_group personnel_offense_type
    pass_complete_flag pass_air_time pass_ball_distance arrived_ball_distance throw_distance throw_direction
    arrived_pred_ball_distance arrived_sideline_distance play_direction_multiplier snap_x_rel pass_x_rel
    arrived_x_rel arrived_endline_distance min_pass_ball_distance min_arrived_ball_distance
    min_arrived_pred_ball_distance""".split()
SPREAD_COLUMNS = """
    down yards_to_go yardline_true snap_x_min snap_x_max snap_y_min snap_y_max pass_x_min pass_x_max pass_y_min
    pass_y_max arrived_x_min arrived_x_max arrived_y_min arrived_y_max snap_frame pass_frame snap_speed pass_speed
    pass_complete_flag play_epa play_comp_air_epa play_comp_yac_epa snap_x_diff snap_y_diff pass_x_diff pass_y_diff
    arrived_x_diff arrived_y_diff pass_time""".split()
HULL_COLUMNS = """
    receiver_count snap_coord_area pass_coord_area arrived_coord_area snap_coord_center_x snap_coord_center_y
    pass_coord_center_x pass_coord_center_y arrived_coord_center_x arrived_coord_center_y center_x_diff
    center_y_diff""".split()


def pass_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per player and downfield pass, oriented by the drop-back. Publish all 118 columns as a view."""
    return publish(
        passes.pass_base(RawTables.in_folder(spark, folder)), "pass_base"
    ).select(*BASE_COLUMNS)


def pass_base_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five `pass_base` rows by game, play and player. Publish them with all columns as a view."""
    preview_df = preview(
        passes.pass_base(RawTables.in_folder(spark, folder)), TRAJECTORY
    )
    return publish(preview_df, "pass_base_preview").select(*BASE_COLUMNS)


def route_runners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offensive skill players who ran a route on each downfield pass."""
    runners_df = receivers.find_route_runners(RawTables.in_folder(spark, folder))
    return runners_df.select(*TRAJECTORY, "crossed_line", "swung", *COORDINATES)


def receiver_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Return route runner positions per pass as aligned coordinate lists and point sets."""
    list_cols = [f"{name}_list" for name in COORDINATES]
    point_cols = [f"{phase}_coords" for phase in PASS_PHASES]
    return _load_geometry(spark, folder).select(
        *PLAY, "receiver_count", *list_cols, *point_cols
    )


def receiver_hulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the area and center of the route runners' convex hull, and the center's displacement before the throw."""
    return _load_geometry(spark, folder).select(*PLAY, *HULL_COLUMNS)


def receiver_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Return route runner spread, hull area and center per pass. Materialize and publish the full table as a view."""
    geometry_df = materialize(_load_geometry(spark, folder), "geometry")
    return publish(geometry_df, "receiver_geometry").select(
        *PLAY, *SPREAD_COLUMNS, *HULL_COLUMNS
    )


def play_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the cohorts each pass belongs to, based on receiver count and time to throw."""
    flags = receivers.cohort_flags()
    return (
        _load_geometry(spark, folder)
        .withColumns(flags)
        .select(*PLAY, "receiver_count", "pass_time", *flags)
    )


def pass_time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of time to throw with 30 equal-width bins."""
    return charts.pass_time_histogram(
        _materialize_geometry(spark, folder, ["pass_time"])
    )


def feature_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the densities of time to throw, hull areas and EPA within each cohort."""
    return charts.feature_density(
        _materialize_geometry(spark, folder, charts.COHORT_INPUTS)
    )


def feature_pair_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the joint distribution of every pair of study features within each cohort."""
    return charts.feature_pair_grid(
        _materialize_geometry(spark, folder, charts.COHORT_INPUTS)
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between study features within each cohort."""
    return charts.feature_correlations(_load_geometry(spark, folder))


def binned_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize time to throw across binned pairs of formation metrics."""
    return charts.binned_scatter(
        _materialize_geometry(spark, folder, charts.FORMATION_INPUTS)
    )


def epa_linear_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit linear trends of EPA against time to throw and hull area."""
    return charts.epa_linear_trends(_load_geometry(spark, folder))


def epa_trend_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence band for each linear EPA trend."""
    return charts.epa_trend_bands(
        _materialize_geometry(spark, folder, charts.COHORT_INPUTS)
    )


def completion_logistic_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a univariate logistic regression of completion on each of five pass features."""
    return charts.completion_logistic_trends(
        _materialize_geometry(spark, folder, charts.FORMATION_INPUTS)
    )


def completion_trend_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence band for each logistic completion trend."""
    return charts.completion_trend_bands(
        _materialize_geometry(spark, folder, charts.FORMATION_INPUTS)
    )


def receiver_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full study in a scratch database and list its fifteen charts and five classifiers."""
    return run_study(
        RawTables.in_folder(spark, folder), Database.scratch(spark, "study")
    )


def _materialize_geometry(
    spark: SparkSession, folder: str, columns: list[str]
) -> DataFrame:
    return materialize(_load_geometry(spark, folder).select(*columns), "geometry")


def _load_geometry(spark: SparkSession, folder: str) -> DataFrame:
    return receivers.receiver_geometry(
        receivers.find_route_runners(RawTables.in_folder(spark, folder))
    )
