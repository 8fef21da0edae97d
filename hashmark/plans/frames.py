"""Per-frame metrics for separation, team shape, space control, pass rush and routes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_max,
    array_min,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hashmark.conventions import FIELD_LENGTH, FIELD_WIDTH, FRAME, PLAY, TRAJECTORY
from hashmark.functions.geometry import convex_hull, nearest_opponents
from hashmark.functions.motion import Vector, seconds_between, distance_yards
from hashmark.functions.orientation import yards_downfield
from hashmark.functions.territory import voronoi_cells, voronoi_areas
from hashmark.operators.ordered import with_lag_columns, with_running_sums
from hashmark.operators.relational import min_aggs
from hashmark.operators.skew import (
    PLAY_ROW_LIMIT,
    broadcast_if_small,
    apply_by_play_size,
    repartition_by_row_limit,
    join_lookup,
)
from hashmark.operators.tracking import is_ball, is_player, deduplicate_player_frames
from hashmark.plans.completion import RUSH_RADII, counts_within
from hashmark.plans.lineups import is_on_side
from hashmark.sources.folders import materialize


def frame_separation(tracking: DataFrame, radius: int = 3) -> DataFrame:
    """Find each player's nearest opponent per frame and count the opponents strictly within `radius`.

    Each frame is searched as an array, avoiding a self-join. A frame too large for one task is split into tiles,
    each pairing one salt bucket from each team, and the per-tile results are merged.
    """
    opponent_count_column = f"opponents_{radius}yd"

    def find_nearest(players: DataFrame, tile_keys: Sequence[str]) -> DataFrame:
        player = struct(col("nfl_id").alias("id"), "home", "x", "y")
        frames = players.groupBy(*FRAME, *tile_keys).agg(
            collect_list(player).alias("players")
        )
        return frames.select(
            *FRAME, inline(nearest_opponents(col("players"), radius))
        ).select(
            *FRAME,
            col("id").alias("nfl_id"),
            _team_name(),
            col("opponent_id").alias("opponent_nfl_id"),
            col("distance").alias("separation"),
            col("within_radius").alias(opponent_count_column),
        )

    def compute_separation(readings: DataFrame, oversized: bool) -> DataFrame:
        players = _get_player_positions(repartition_by_row_limit(readings, oversized))
        if not oversized:
            return find_nearest(players, [])
        replicated = _salt_frames(players).withColumn(
            "against", explode(sequence(lit(0), col("parts") - 1))
        )
        tile = when(col("home"), array("part", "against")).otherwise(
            array("against", "part")
        )
        return (
            find_nearest(replicated.withColumn("tile", tile), ["tile"])
            .groupBy(*FRAME, "nfl_id", "team")
            .agg(
                min_by(
                    "opponent_nfl_id", struct("separation", "opponent_nfl_id")
                ).alias("opponent_nfl_id"),
                F.min("separation").alias("separation"),
                F.sum(opponent_count_column).alias(opponent_count_column),
            )
        )

    return apply_by_play_size(tracking, compute_separation)


def frame_team_hulls(tracking: DataFrame) -> DataFrame:
    """Compute each team's spread, convex hull area and centre per frame.

    For a frame too large for one task, each team's salt buckets are first reduced to their own hull vertices.
    """
    team_keys = [*FRAME, "home"]

    def collect_team_points(readings: DataFrame, oversized: bool) -> DataFrame:
        players = _get_player_positions(repartition_by_row_limit(readings, oversized))
        point_aggs = [
            count("*").alias("player_count"),
            collect_list(struct("x", "y")).alias("points"),
        ]
        if not oversized:
            return players.groupBy(*team_keys).agg(*point_aggs)
        buckets = _salt_frames(players).groupBy(*team_keys, "part").agg(*point_aggs)
        return (
            buckets.withColumn("corners", convex_hull(col("points"))["corners"])
            .groupBy(*team_keys)
            .agg(
                F.sum("player_count").alias("player_count"),
                flatten(collect_list("corners")).alias("points"),
            )
        )

    hulls = apply_by_play_size(tracking, collect_team_points).withColumn(
        "hull", convex_hull(col("points"))
    )
    return hulls.select(
        *FRAME,
        _team_name(),
        "player_count",
        *[
            (array_max(f"points.{axis}") - array_min(f"points.{axis}")).alias(
                f"{axis}_diff"
            )
            for axis in "xy"
        ],
        col("hull.area").alias("hull_area"),
        "hull.center_x",
        "hull.center_y",
    )


def frame_space_control(tracking: DataFrame) -> DataFrame:
    """Compute each player's Voronoi cell `area` and their team's share of the field per frame.

    Players with identical coordinates split their cell equally. A frame too large for one task is split into tiles
    of two salt buckets to find the neighbours bounding each cell; the cell is then computed from only those.
    """
    position_keys = [*FRAME, "x", "y"]
    team_keys = [*FRAME, "home"]

    def build_point(needs_cell: Column) -> Column:
        return struct("id", "home", "x", "y", needs_cell.alias("wanted"))

    def compute_areas(players: DataFrame) -> DataFrame:
        frames = players.groupBy(*FRAME).agg(
            collect_list(struct("id", "home", "x", "y")).alias("players")
        )
        return frames.select(*FRAME, inline(voronoi_areas(col("players"))))

    def compute_areas_tiled(players: DataFrame) -> DataFrame:
        sites = players.groupBy(*position_keys).agg(
            F.min("id").alias("nfl_id"), F.min("home").alias("home")
        )
        salted = _salt_frames(sites).withColumnRenamed("nfl_id", "id")
        replicated = salted.withColumn(
            "against", explode(sequence(lit(0), col("parts") - 1))
        )
        tiles = replicated.groupBy(
            *FRAME, least("part", "against"), greatest("part", "against")
        )
        tiles = tiles.agg(collect_list(build_point(lit(True))).alias("points"))
        site_neighbours = tiles.select(
            *FRAME, inline(voronoi_cells(col("points"), with_rivals=True))
        )
        site_neighbours = site_neighbours.groupBy(*position_keys, "id", "home").agg(
            flatten(collect_set("rivals")).alias("rivals")
        )
        neighbour_points = transform(
            "rivals",
            lambda point: build_point(lit(False))
            .withField("x", point.x)
            .withField("y", point.y),
        )
        cells = site_neighbours.select(
            *FRAME,
            inline(
                voronoi_cells(array_append(neighbour_points, build_point(lit(True))))
            ),
        )
        cells = cells.join(players.groupBy(*position_keys).count(), position_keys)
        areas = materialize(
            cells.select(*position_keys, (col("area") / col("count")).alias("area")),
            "cells",
        )
        player_areas = materialize(players.join(areas, position_keys), "areas")
        return player_areas.join(
            broadcast_if_small(
                player_areas.groupBy(*team_keys).agg(F.sum("area").alias("team_area"))
            ),
            team_keys,
        )

    def compute_space_control(readings: DataFrame, oversized: bool) -> DataFrame:
        players = _get_player_positions(
            repartition_by_row_limit(readings, oversized)
        ).withColumnRenamed("nfl_id", "id")
        team_share = (col("team_area") / (FIELD_LENGTH * FIELD_WIDTH)).alias(
            "team_share"
        )
        cells = compute_areas_tiled(players) if oversized else compute_areas(players)
        return cells.select(
            *FRAME, col("id").alias("nfl_id"), _team_name(), "area", team_share
        )

    return apply_by_play_size(tracking, compute_space_control)


def pressure_timeline(
    passes: DataFrame, tracking: DataFrame, radii: Sequence[int] = RUSH_RADII
) -> DataFrame:
    """Compute defender proximity to the ball in each ball frame from snap to throw, per `passes_enhanced` play."""
    dropbacks = passes.groupBy(*PLAY).agg(
        F.min("snap_frame").alias("snap_frame"),
        F.max("pass_frame").alias("pass_frame"),
        collect_set(when(is_on_side("defense"), col("nfl_id"))).alias("defenders"),
    )
    frame = col("frame_id")
    snap_frame = col("snap_frame")

    def get_dropback_positions(readings: DataFrame, oversized: bool) -> DataFrame:
        return (
            join_lookup(readings, dropbacks, PLAY, salted=oversized)
            .filter(frame.between(snap_frame, col("pass_frame")))
            .filter(
                is_ball() | (is_player() & array_contains("defenders", col("nfl_id")))
            )
            .groupBy(
                *FRAME, "snap_frame", when(is_player(), col("nfl_id")).alias("defender")
            )
            .agg(*min_aggs(["x", "y"]))
        )

    is_ball_row = col("defender").isNull()
    ball = Vector(
        *[
            F.min(when(is_ball_row, axis)).over(Window.partitionBy(*FRAME))
            for axis in Vector.named()
        ]
    )
    return (
        apply_by_play_size(tracking, get_dropback_positions)
        .withColumns({"ball_x": ball.x, "ball_y": ball.y})
        .withColumn(
            "distance",
            when(~is_ball_row, distance_yards(Vector.named(), Vector.named("ball_"))),
        )
        .groupBy(*FRAME, seconds_between(snap_frame, frame).alias("seconds"))
        .agg(
            count("distance").alias("defender_count"),
            F.min("distance").alias("closest_distance"),
            *counts_within(col("distance"), radii, "rushers"),
            bool_or(is_ball_row).alias("ball_seen"),
        )
        .filter("ball_seen")
        .drop("ball_seen")
    )


def oriented_routes(runners: DataFrame, tracking: DataFrame) -> DataFrame:
    """Return each route from snap to pass arrival, in yards from the line of scrimmage, with cumulative distance."""
    reference_columns = ["snap_frame", "snap_ball_x", "play_direction_multiplier"]
    routes = runners.select(*TRAJECTORY, *reference_columns, "arrived_frame")
    frame = col("frame_id")

    def build_paths(readings: DataFrame, oversized: bool) -> DataFrame:
        route_readings = join_lookup(
            readings, routes, TRAJECTORY, salted=oversized
        ).filter(frame.between(col("snap_frame"), col("arrived_frame")))
        points = deduplicate_player_frames(
            route_readings, ["x", "y", *reference_columns]
        ).dropna(subset=["x", "y"])
        lagged = with_lag_columns(
            points, TRAJECTORY, ["frame_id"], ["x", "y"], oversized
        )
        steps = lagged.withColumn(
            "step", zeroifnull(Vector.named("lag_").towards(Vector.named()).length())
        )
        return with_running_sums(steps, TRAJECTORY, ["frame_id"], ["step"], oversized)

    return apply_by_play_size(tracking, build_paths).select(
        *TRAJECTORY,
        "frame_id",
        seconds_between(col("snap_frame"), frame).alias("seconds"),
        yards_downfield(
            col("x"), col("snap_ball_x"), col("play_direction_multiplier")
        ).alias("x_rel"),
        "y",
        col("running_step").alias("path_length"),
    )


def _get_player_positions(readings: DataFrame) -> DataFrame:
    """Return one row per frame and home or away player with non-null coordinates, plus a `home` flag."""
    # Integers allow hash aggregation, while strings force a sort. The rank preserves order: `away` is 1, `home` is 3.
    team_rank = expr(
        "int(team >= 'away') + int(team > 'away') + int(team >= 'home') + int(team > 'home')"
    )
    deduplicated = deduplicate_player_frames(
        readings.withColumn("team_rank", team_rank), ["x", "y", "team_rank"]
    )
    return (
        deduplicated.dropna(subset=["x", "y"])
        .filter("team_rank IN (1, 3)")
        .withColumn("home", col("team_rank") == 3)
    )


def _team_name() -> Column:
    return when(col("home"), "home").otherwise("away").alias("team")


def _salt_frames(players: DataFrame) -> DataFrame:
    """Hash each player to a salt bucket (`part`), deriving the frame's bucket count (`parts`) from the row limit."""
    bucket_counts = players.groupBy(*FRAME).agg(
        ceil(count("*") / PLAY_ROW_LIMIT.of(players)).alias("parts")
    )
    joined = players.join(
        broadcast_if_small(bucket_counts.filter("parts > 1")), FRAME, "left"
    ).fillna({"parts": 1})
    return joined.withColumn("part", pmod(xxhash64("nfl_id"), "parts"))
