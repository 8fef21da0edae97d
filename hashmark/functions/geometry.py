"""Convex hulls and nearest neighbours for point sets stored in array columns.

Both algorithms need a conditional loop, which Spark's array functions can only emulate with an all-pairs
comparison. The loops run in NumPy instead, vectorized over all point sets in an Arrow batch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hashmark.conventions import TOLERANCE
from hashmark.session import register_module_by_value

register_module_by_value(__name__)


def convex_hull(points: Column) -> Column:
    """Compute the convex hull of an `array<struct<x, y>>`, ignoring points with a missing coordinate.

    Returns `struct<area, center_x, center_y, corners>`. The centre is the centroid of the hull's area. Collinear,
    coincident or fewer than three points have area 0 and are centred on their bounding box.
    """
    return_type = "struct<area: double, center_x: double, center_y: double, corners: array<struct<x: double, y: double>>>"
    return arrow_udf(_measure_hulls, return_type)(points)


def nearest_opponents(players: Column, radius: float) -> Column:
    """Find each player's nearest opponent in an `array<struct<id, home, x, y>>` without nulls.

    Returns `array<struct<id, home, opponent_id, distance, within_radius>>`, empty if only one team is present.
    Distances are rounded to 0.01 before comparison. Ties are broken by lowest ID, and `radius` is exclusive.
    """

    def find_nearest(groups: pa.Array) -> pa.Array:
        return _find_nearest_opponents(groups, radius)

    return_type = "array<struct<id: bigint, home: boolean, opponent_id: bigint, distance: double, within_radius: bigint>>"
    return arrow_udf(find_nearest, return_type)(players)


def unpack_groups(groups: pa.Array, *fields: str) -> list[np.ndarray]:
    """Flatten lists of structs into NumPy arrays: each element's group index, then one array per requested field."""
    elements = groups.flatten()
    columns = [
        pc.list_parent_indices(groups),
        *(pc.struct_field(elements, field) for field in fields),
    ]
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def pack_groups(group: np.ndarray, group_count: int, **fields: np.ndarray) -> pa.Array:
    """Build lists of structs from flat arrays, the inverse of `unpack_groups`. Elements must be sorted by group."""
    offsets = np.searchsorted(group, np.arange(group_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def _measure_hulls(groups: pa.Array) -> pa.Array:
    group_count = len(groups)
    group, x, y = unpack_groups(groups, "x", "y")
    order = np.lexsort((y, x, group))
    group, x, y = group[order], x[order], y[order]
    is_valid = ~(np.isnan(x) | np.isnan(y))
    is_valid[1:] &= (group[1:] != group[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])
    group = group[is_valid]
    x = x[is_valid]
    y = y[is_valid]

    # Apply the shoelace formula relative to the bounding box centre to preserve precision for thin hulls.
    mid_x = _midrange(group, x, group_count)
    mid_y = _midrange(group, y, group_count)
    dx, dy = x - mid_x[group], y - mid_y[group]
    double_area, moment_x, moment_y = np.zeros((3, group_count))
    is_vertex = np.zeros(len(x), bool)
    for scan_order in (np.arange(len(x)), np.arange(len(x))[::-1]):
        chain = _monotone_chain(scan_order, group, x, y)
        is_vertex[chain] = True
        is_edge = group[chain[:-1]] == group[chain[1:]]
        a, b = chain[:-1][is_edge], chain[1:][is_edge]
        cross = dx[a] * dy[b] - dx[b] * dy[a]
        double_area += np.bincount(group[a], cross, group_count)
        moment_x += np.bincount(group[a], (dx[a] + dx[b]) * cross, group_count)
        moment_y += np.bincount(group[a], (dy[a] + dy[b]) * cross, group_count)

    is_degenerate = double_area / 2 < TOLERANCE
    divisor = np.where(is_degenerate, np.inf, 3 * double_area)
    return pa.StructArray.from_arrays(
        [
            pa.array(np.where(is_degenerate, 0.0, double_area / 2)),
            pa.array(mid_x + moment_x / divisor, from_pandas=True),
            pa.array(mid_y + moment_y / divisor, from_pandas=True),
            pack_groups(group[is_vertex], group_count, x=x[is_vertex], y=y[is_vertex]),
        ],
        ["area", "center_x", "center_y", "corners"],
    )


def _midrange(group: np.ndarray, values: np.ndarray, group_count: int) -> np.ndarray:
    """Return the midpoint of each group's minimum and maximum, or NaN for an empty group."""
    low, high = np.full((2, group_count), np.nan)
    np.fmin.at(low, group, values)
    np.fmax.at(high, group, values)
    return (low + high) / 2


def _monotone_chain(
    chain: np.ndarray, group: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Compute each group's lower or upper hull by dropping sorted points until only left turns remain (Andrew, 1979)."""
    while True:
        prev = chain[:-2]
        curr = chain[1:-1]
        nxt = chain[2:]
        cross = (x[curr] - x[prev]) * (y[nxt] - y[curr]) - (y[curr] - y[prev]) * (
            x[nxt] - x[curr]
        )
        non_convex = np.flatnonzero((group[prev] == group[nxt]) & (cross <= 0))
        if not non_convex.size:
            return chain
        chain = np.delete(chain, non_convex + 1)


def _round_to_hundredths(yards: np.ndarray) -> np.ndarray:
    return np.floor(yards * 100 + 0.5) / 100


def _find_nearest_opponents(groups: pa.Array, radius: float) -> pa.Array:
    """Scan both directions along x from each player until the x distance alone rules out the remaining opponents."""
    columns = unpack_groups(groups, "x", "y", "id", "home")
    order = np.lexsort((columns[1], columns[0]))
    group, x, y, ids, home = (column[order] for column in columns)
    min_distance = np.full(len(x), np.inf)
    opponent_id, within_radius = np.zeros((2, len(x)), np.int64)

    for team_mask in (home, ~home):
        team = np.flatnonzero(team_mask)
        opponents = np.flatnonzero(~team_mask)
        insertion_idx = np.searchsorted(opponents, team)
        for step, start in ((1, insertion_idx), (-1, insertion_idx - 1)):
            player, cursor = team, start
            while player.size:
                in_bounds = (cursor >= 0) & (cursor < len(opponents))
                player = player[in_bounds]
                cursor = cursor[in_bounds]
                candidate = opponents[cursor]
                dx = x[candidate] - x[player]
                dy = y[candidate] - y[player]
                distance = _round_to_hundredths(np.sqrt(dx * dx + dy * dy))
                best = min_distance[player]
                in_range = (group[candidate] == group[player]) & (
                    _round_to_hundredths(np.abs(dx)) <= np.maximum(best, radius)
                )
                is_better = in_range & (
                    (distance < best)
                    | ((distance == best) & (ids[candidate] < opponent_id[player]))
                )
                min_distance[player[is_better]], opponent_id[player[is_better]] = (
                    distance[is_better],
                    ids[candidate[is_better]],
                )
                within_radius[player] += in_range & (distance < radius)
                player = player[in_range]
                cursor = cursor[in_range] + step

    found = np.isfinite(min_distance)
    fields = {
        "id": ids,
        "home": home,
        "opponent_id": opponent_id,
        "distance": min_distance,
        "within_radius": within_radius,
    }
    return pack_groups(
        group[found],
        len(groups),
        **{name: values[found] for name, values in fields.items()}
    )
