"""Tests for space control against a fine-grid approximation, and route clustering against hand-computed shapes."""

import numpy as np
import pytest

from hashmark.functions import territory
from hashmark.functions.geometry import pack_groups, unpack_groups
from hashmark.operators.skew import PLAY_ROW_LIMIT
from hashmark.plans import routes
from hashmark.plans.frames import frame_space_control
from hashmark.session import create_small_dataframe
from tests.support import table

RNG = np.random.default_rng(1)
FRAMES = [
    [(10, 10)],
    [(20, 5), (40, 5), (100, 5), (40, 5)],
    [(-30, 20), (-10, 20), (60, 80), (60, 20)],
    [(x, y) for x in (0, 40, 80, 120) for y in (0, 26.65, 53.3)],
    RNG.uniform([-5, -5], [125, 58], (40, 2)).tolist(),
]


@pytest.mark.parametrize("max_play_rows", [1000, 6])
def test_voronoi_areas_match_grid_approximation(spark, configure, max_play_rows):
    configure(PLAY_ROW_LIMIT.setting, max_play_rows)
    tracking_rows = [
        {
            "game_id": 1,
            "play_id": 1,
            "frame_id": frame_id,
            "nfl_id": n,
            "display_name": "P",
            "x": 1.0 * x,
            "y": 1.0 * y,
        }
        | {"team": "home" if n % 2 else "away"}
        for frame_id, points in enumerate(FRAMES)
        for n, (x, y) in enumerate(points)
    ]
    actual_pdf = (
        frame_space_control(table(spark, "tracking", tracking_rows * 2))
        .toPandas()
        .sort_values("nfl_id")
    )
    grid = np.add.outer(
        (np.arange(600) + 0.5) * 0.2, (np.arange(533) + 0.5) * 0.1j
    ).reshape(-1, 1)
    assert len(actual_pdf) == len(tracking_rows)
    for frame_id, pdf in actual_pdf.groupby("frame_id"):
        distances = np.abs(grid - np.array(FRAMES[frame_id]) @ [1, 1j])
        is_nearest = distances == distances.min(axis=1, keepdims=True)
        grid_areas = (is_nearest.T / is_nearest.sum(axis=1)).sum(axis=1) * 0.02
        assert pdf.area.tolist() == pytest.approx(grid_areas, rel=0.01, abs=0.5)
        assert pdf.area.sum() == pytest.approx(6396, abs=1e-6)
        assert pdf.team_share.tolist() == pytest.approx(
            (pdf.groupby("team").area.transform("sum") / 6396).tolist()
        )
    assert actual_pdf[actual_pdf.frame_id == 1].area.tolist() == pytest.approx(
        [30 * 53.3, 20 * 53.3, 50 * 53.3, 20 * 53.3]
    )


def compute_voronoi_areas_by_clipping(x, y):
    """Return packed frames and clipped Voronoi areas for (frame, player) arrays. Coincident players split a cell evenly."""
    frame_indices = np.arange(x.size) // x.shape[1]
    points = x + 1j * y
    all_true = np.ones(x.size, bool)
    frames = pack_groups(
        frame_indices,
        len(x),
        id=np.arange(x.size),
        home=all_true,
        x=x.ravel(),
        y=y.ravel(),
        wanted=all_true,
    )
    _, cell_areas = unpack_groups(
        territory._compute_voronoi_cells(frames, with_rivals=False), "area"
    )
    return (
        frames,
        cell_areas / (points[:, :, None] == points[:, None]).sum(axis=2).ravel(),
    )


def test_non_degenerate_frames_skip_polygon_clipping(monkeypatch):
    frames, expected = compute_voronoi_areas_by_clipping(
        *np.random.default_rng(2).uniform(-5, 60, (2, 300, 22))
    )
    monkeypatch.setattr(territory, "_cut_cells", None)
    assert unpack_groups(territory._compute_voronoi_areas(frames), "area")[
        1
    ] == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize("players", [1, 2, 3, 6, 22])
@pytest.mark.parametrize("jitter", [0, 1e-13, 1e-9, 1e-3])
def test_voronoi_areas_handle_collinear_mirrored_and_coincident_players(
    players, jitter
):
    rng = np.random.default_rng(players)
    x, y = rng.integers(-1, 8, (2, 300, players)) + jitter * rng.normal(
        size=(2, 300, players)
    )
    frames, expected = compute_voronoi_areas_by_clipping(x * 20, y * 53.3 / 6)
    assert unpack_groups(territory._compute_voronoi_areas(frames), "area")[
        1
    ] == pytest.approx(expected, abs=1e-7)


def test_route_shapes_are_interpolated_and_mirrored(spark):
    path = [(0, -1.0, 10.0), (5, 9.0, 10.0), (7, None, 0.0), (20, 9.0, 25.0)]
    points = [(1, 1, 1, *point) for point in path] + [
        (1, 1, 2, frame_id + 3, x, 50 - y) for frame_id, x, y in path
    ]
    schema = (
        "game_id long, play_id long, nfl_id long, frame_id long, x_rel double, y double"
    )
    shapes_df = routes.route_shapes(
        create_small_dataframe(spark, [*points, (1, 1, 3, 0, 0.0, 0.0)], schema)
    )
    clustered_rows = routes.cluster_routes(shapes_df).collect()
    expected = [4, 8, *[10] * 8, 0, 0, 1, 3, 5, 7, 9, 11, 13, 15]
    assert [row[3:] for row in clustered_rows] == [
        pytest.approx([*expected, 0, 0], abs=1e-9)
    ] * 2


def test_clustering_recovers_distinct_groups_regardless_of_partitioning(spark):
    shapes = np.repeat(RNG.normal(size=(10, 20)) * 20, 60, axis=0) + RNG.normal(
        size=(600, 20)
    )
    schema = ", ".join(
        ["nfl_id long", *(f"{name} double" for name in routes.SHAPE_COLUMNS)]
    )
    df = create_small_dataframe(
        spark, [(n, *shape) for n, shape in enumerate(shapes.tolist())], schema
    )
    first, second = (
        routes.cluster_routes(input_df).orderBy("nfl_id").toPandas()
        for input_df in (df, df.repartition(3))
    )
    assert first.route_type.tolist() == second.route_type.tolist()
    clusters = shapes.reshape(10, 60, 20)
    distances = np.linalg.norm(clusters - clusters.mean(axis=1, keepdims=True), axis=2)
    assert first.distance.tolist() == pytest.approx(distances.ravel())
