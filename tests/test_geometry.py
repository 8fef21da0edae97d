"""Tests for convex hulls and nearest opponents against brute-force references."""

import math
import random
from fractions import Fraction
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hashmark.functions.geometry import convex_hull, nearest_opponents
from hashmark.session import create_small_dataframe


def compute_hulls(spark, point_sets):
    points_df = create_small_dataframe(
        spark, zip(point_sets), "points array<struct<x: double, y: double>>"
    ).coalesce(1)
    return [
        tuple(hull)[:3]
        for (hull,) in points_df.select(convex_hull(col("points"))).collect()
    ]


def compute_exact_hull(points):
    """Return the convex hull area and centroid of integer points.

    A directed segment is a hull edge if no point lies to its right and no collinear point lies beyond its endpoints.
    """

    def is_hull_edge(a, b):
        cross_products = [
            (b[0] - a[0]) * (y - a[1]) - (b[1] - a[1]) * (x - a[0]) for x, y in points
        ]
        dot_products = [
            (x - a[0]) * (b[0] - x) + (y - a[1]) * (b[1] - y) for x, y in points
        ]
        return min(zip(cross_products, dot_products)) >= (0, 0)

    edges = [
        (a, b, a[0] * b[1] - b[0] * a[1])
        for a, b in permutations(set(points), 2)
        if is_hull_edge(a, b)
    ]
    twice_area = sum(cross for _, _, cross in edges)
    if not twice_area:
        return 0, *((min(coords) + max(coords)) / 2 for coords in zip(*points))
    return twice_area / 2, *(
        Fraction(sum((a[i] + b[i]) * cross for a, b, cross in edges), 3 * twice_area)
        for i in (0, 1)
    )


def test_known_hulls(spark):
    cases = [
        ([(0, 0), (4, 0), (4, 4), (0, 4), (1, 1), (2, 0), (0, 0)], (16, 2, 2)),
        ([(0, 0), (6, 0), (2, 3), (0, 3), (None, 9), (9, None)], (12, 13 / 6, 1.25)),
        ([(0, 0), (1, 1), (4, 4)], (0, 2, 2)),
        ([(100.1, 50.3), (100.2, 50.6), (100.7, 52.1)], (0, 100.4, 51.2)),
        ([(1, 2), (3, 6)], (0, 2, 4)),
        ([(1, 2)] * 3, (0, 1, 2)),
        ([(None, 1)], (0, None, None)),
        ([], (0, None, None)),
        (None, (0, None, None)),
    ]
    for hull, (_, expected) in zip(
        compute_hulls(spark, [points for points, _ in cases]), cases, strict=True
    ):
        assert hull == pytest.approx(expected)
    assert compute_hulls(spark, [[]]) == [(0, None, None)]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=14
        ),
        min_size=10,
    )
)
def test_hulls_match_brute_force_far_from_origin(spark, point_sets):
    field_point_sets = [
        [(100 + x / 10, 50 + y / 10) for x, y in points] for points in point_sets
    ]
    for hull, points in zip(
        compute_hulls(spark, field_point_sets), point_sets, strict=True
    ):
        area, x, y = compute_exact_hull(points)
        assert hull == pytest.approx((area / 100, 100 + x / 10, 50 + y / 10), abs=1e-9)


def test_hull_of_large_point_set(spark):
    circle = [(math.cos(step / 1000), math.sin(step / 1000)) for step in range(6284)]
    (hull,) = compute_hulls(spark, [circle + [(x * 0.7, y * 0.3) for x, y in circle]])
    assert hull == pytest.approx((math.pi, 0, 0), abs=1e-5)


def test_nearest_opponents_match_brute_force(spark):
    rng = random.Random(1)

    def generate_player(player_id, grid_size):
        return (
            player_id,
            rng.random() < 0.5,
            rng.randrange(grid_size) * 20 / grid_size,
            rng.randrange(grid_size) * 8 / grid_size,
        )

    player_counts = (0, 1, 2, 3, 22, 22, 22, 300)
    grid_sizes = (1, 4, 20, 5000)
    frames = [
        [generate_player(player_id, grid_size) for player_id in range(count)]
        for count in player_counts
        for grid_size in grid_sizes
    ]
    schema = "players array<struct<id: bigint, home: boolean, x: double, y: double>>"
    results = (
        create_small_dataframe(spark, zip(frames), schema)
        .select(nearest_opponents(col("players"), 3))
        .collect()
    )
    for (actual,), players in zip(results, frames, strict=True):
        expected = []
        for player_id, is_home, *point in players:
            distances = sorted(
                (round(math.dist(point, other_point), 2), other_id)
                for other_id, other_is_home, *other_point in players
                if other_is_home != is_home
            )
            expected += [
                (
                    player_id,
                    is_home,
                    opponent_id,
                    distance,
                    sum(d < 3 for d, _ in distances),
                )
                for distance, opponent_id in distances[:1]
            ]
        assert sorted(map(tuple, actual)) == expected
