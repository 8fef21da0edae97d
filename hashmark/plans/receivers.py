"""Geometry features of a pass's route runners at the snap, throw and ball arrival.

Runners are rostered players with one row each, so the arrays collected per play are bounded by the roster size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    lit,
    signum,
    size,
    sort_array,
    struct,
    when,
)

from hashmark.conventions import PASS_PHASES, PLAY
from hashmark.functions.geometry import convex_hull
from hashmark.functions.motion import seconds_between
from hashmark.functions.numeric import is_true
from hashmark.operators.relational import max_aggs, min_aggs, build_struct
from hashmark.plans.lineups import is_on_side
from hashmark.plans.passes import build_downfield_lineups
from hashmark.sources.tables import RawTables

SWING_YARDS = 5
COORDINATES = [f"{phase}_{axis}" for phase in PASS_PHASES for axis in "xy"]

_SITUATION_COLUMNS = ["down", "yards_to_go", "yardline_true"]
_TIMING_AND_OUTCOME_COLUMNS = """
    snap_frame pass_frame snap_speed pass_speed pass_complete_flag play_epa play_comp_air_epa play_comp_yac_epa
""".split()


def route_runners(passes: DataFrame, swing_yards: float = SWING_YARDS) -> DataFrame:
    """Filter `pass_base` to skill players who crossed the line of scrimmage or swung out laterally by the throw."""
    scrimmage_x = col("snap_ball_x")
    start_x = col("snap_x")
    end_x = col("pass_x")
    route_flags = {
        "crossed_line": is_true(
            signum(start_x - scrimmage_x) * signum(end_x - scrimmage_x) < 0
        ),
        "swung": is_true(F.abs(col("pass_y") - col("snap_y")) > swing_yards),
    }
    eligible = passes.filter(
        "position_group = 'SKILL' AND personnel_offense_type = 'conventional'"
    )
    return (
        eligible.filter(is_on_side("offense"))
        .withColumns(route_flags)
        .filter("crossed_line OR swung")
    )


def find_route_runners(tables: RawTables) -> DataFrame:
    """Find route runners directly from the raw tables, skipping the accelerations that only `pass_base` needs."""
    return route_runners(build_downfield_lineups(tables, motion=False))


def receiver_geometry(runners: DataFrame) -> DataFrame:
    """Aggregate route runners to one row per pass (56 columns): positions, spread, convex hull area and centre.

    Arrays are sorted by player id and preserve nulls, so an index refers to the same runner in every array.
    `pass_time` is the time from snap to throw in seconds.
    """
    per_play = runners.groupBy(*PLAY).agg(
        *max_aggs(_SITUATION_COLUMNS),
        *min_aggs(COORDINATES, "{}_min"),
        *max_aggs(COORDINATES, "{}_max"),
        *max_aggs(_TIMING_AND_OUTCOME_COLUMNS),
        sort_array(collect_list(struct("nfl_id", *COORDINATES))).alias("runners"),
    )
    coords = {name: col(f"runners.{name}") for name in COORDINATES}
    feature_cols = {
        **{f"{name}_list": values for name, values in coords.items()},
        **{
            f"{phase}_coords": _points(coords[f"{phase}_x"], coords[f"{phase}_y"])
            for phase in PASS_PHASES
        },
        **{
            f"{name}_diff": col(f"{name}_max") - col(f"{name}_min")
            for name in COORDINATES
        },
        "pass_time": seconds_between(col("snap_frame"), col("pass_frame")),
        "receiver_count": size("runners"),
    }
    return _with_hulls(per_play.withColumns(feature_cols).drop("runners"))


def cohort_flags() -> dict[str, Column]:
    """Return non-null boolean flags for the `receiver_geometry` cohorts compared in the study."""
    receiver_count = col("receiver_count")
    pass_time = col("pass_time")
    conditions = {
        "one_receiver": receiver_count == 1,
        "two_receivers": receiver_count == 2,
        "three_plus_receivers": receiver_count > 2,
        "over_1s": pass_time > 1,
        "under_4s": pass_time < 4,
    }
    is_first_down_with_area = (col("pass_coord_area") > 0) & (col("down") == 1)
    conditions["narrow"] = (
        conditions["over_1s"]
        & conditions["under_4s"]
        & conditions["three_plus_receivers"]
        & is_first_down_with_area
    )
    return {name: is_true(condition) for name, condition in conditions.items()}


def explode_cohorts(geometry: DataFrame) -> DataFrame:
    """Explode to one row per pass and matching `cohort`: `three_plus`, and `timed_<receivers>` for throws at 1-4 s."""
    flags = cohort_flags()
    cohorts = array(
        when(flags["three_plus_receivers"], "three_plus"),
        when(
            flags["over_1s"] & flags["under_4s"],
            concat(lit("timed_"), col("receiver_count")),
        ),
    )
    return geometry.withColumn("cohort", explode(cohorts)).filter(
        col("cohort").isNotNull()
    )


def _points(xs: Column, ys: Column) -> Column:
    return arrays_zip(xs, ys).cast("array<struct<x: double, y: double>>")


def _with_hulls(geometry: DataFrame) -> DataFrame:
    hulls = {
        f"{phase}_hull": convex_hull(col(f"{phase}_coords")) for phase in PASS_PHASES
    }
    measures = {}
    for phase in PASS_PHASES:
        center = {axis: col(f"{phase}_hull.center_{axis}") for axis in "xy"}
        measures[f"{phase}_coord_area"] = col(f"{phase}_hull.area")
        measures[f"{phase}_coord_center"] = when(
            center["x"].isNotNull(), build_struct(**center)
        )
        measures |= {f"{phase}_coord_center_{axis}": center[axis] for axis in "xy"}
    for axis in "xy":
        displacement = (
            measures[f"pass_coord_center_{axis}"]
            - measures[f"snap_coord_center_{axis}"]
        )
        measures[f"center_{axis}_diff"] = F.abs(displacement)
    return geometry.withColumns(hulls).withColumns(measures).drop(*hulls)
