"""Voronoi cells: the region of the field nearest to each point in a set.

Each cell starts as the whole field and is clipped by the bisector with each neighbour, nearest first, until the next one
is too far away to affect it. Points are represented as complex numbers, and clipping is vectorized over an Arrow batch.

Typical frames use a fast path that builds no polygons: a cell's area is the sum of the triangles formed by its point and
its edges, where each edge is the segment of a bisector or field boundary that satisfies the cell's other constraints.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hashmark.conventions import FIELD_LENGTH, FIELD_WIDTH
from hashmark.functions.geometry import pack_groups, unpack_groups
from hashmark.session import register_module_by_value

register_module_by_value(__name__)

FIELD_CORNERS = np.array(
    [0, FIELD_LENGTH, FIELD_LENGTH + FIELD_WIDTH * 1j, FIELD_WIDTH * 1j]
)
DISTANCES_PER_BATCH = 1 << 17

# The edge method is O(n^3) per frame. It is accepted only if no points nearly coincide and areas sum to the field area.
MAX_EDGE_METHOD_POINTS = 32
MIN_DISTANCE = 1e-3
AREA_TOLERANCE = 1e-8
FRAMES_PER_BATCH = 128


def voronoi_areas(players: Column) -> Column:
    """Compute the Voronoi area of each player in an `array<struct<id, home, x, y>>` without nulls.

    Returns `array<struct<id, home, area, team_area>>`. Players at the same coordinates split their shared cell equally.
    """
    fields = "id: bigint, home: boolean, area: double, team_area: double"
    return arrow_udf(_compute_voronoi_areas, f"array<struct<{fields}>>")(players)


def voronoi_cells(points: Column, with_rivals: bool = False) -> Column:
    """Compute the Voronoi cell of each `wanted` point in an `array<struct<id, home, x, y, wanted>>` without nulls.

    Returns `array<struct<id, home, x, y, area, rivals>>`. Coincident points each get the full area of their shared cell.
    If `with_rivals` is set, `rivals` lists enough neighbours to reconstruct the cell; otherwise it is empty.
    """

    def compute_cells(groups: pa.Array) -> pa.Array:
        return _compute_voronoi_cells(groups, with_rivals)

    point_fields = "x: double, y: double"
    fields = f"id: bigint, home: boolean, {point_fields}, area: double, rivals: array<struct<{point_fields}>>"
    return arrow_udf(compute_cells, f"array<struct<{fields}>>")(points)


def _compute_voronoi_cells(groups: pa.Array, with_rivals: bool) -> pa.Array:
    group, x, y, ids, home, wanted = unpack_groups(
        groups, "x", "y", "id", "home", "wanted"
    )
    areas, (cell_idx, neighbour_idx) = _areas_by_clipping(
        group, x + 1j * y, wanted, with_rivals
    )
    neighbour_idx = neighbour_idx[np.argsort(cell_idx, kind="stable")]
    neighbours = pack_groups(
        np.sort(cell_idx), len(x), x=x[neighbour_idx], y=y[neighbour_idx]
    ).filter(wanted)
    fields = {"id": ids, "home": home, "x": x, "y": y, "area": areas}
    return pack_groups(
        group[wanted],
        len(groups),
        **{name: v[wanted] for name, v in fields.items()},
        rivals=neighbours,
    )


def _compute_voronoi_areas(groups: pa.Array) -> pa.Array:
    group, x, y, ids, home = unpack_groups(groups, "x", "y", "id", "home")
    sizes = np.bincount(group)
    areas = np.full(len(group), np.nan)
    offsets = sizes.cumsum() - sizes
    for size in np.unique(sizes[sizes <= MAX_EDGE_METHOD_POINTS]):
        same_size_offsets = offsets[sizes == size]
        for start in range(0, len(same_size_offsets), FRAMES_PER_BATCH):
            batch_idx = (
                np.arange(size)[:, None]
                + same_size_offsets[start : start + FRAMES_PER_BATCH]
            )
            areas[batch_idx] = _areas_by_edges(x[batch_idx], y[batch_idx])

    is_valid_total = (
        np.abs(np.bincount(group, areas) - FIELD_LENGTH * FIELD_WIDTH) <= AREA_TOLERANCE
    )
    if len(fallback := np.flatnonzero(~is_valid_total[group])):
        cell_areas, _ = _areas_by_clipping(
            group[fallback],
            x[fallback] + 1j * y[fallback],
            np.ones(len(fallback), bool),
            with_rivals=False,
        )
        positions = np.column_stack([group[fallback], x[fallback], y[fallback]])
        _, position_idx, player_counts = np.unique(
            positions, axis=0, return_inverse=True, return_counts=True
        )
        areas[fallback] = cell_areas / player_counts[position_idx]
    team_key = 2 * group + home
    return pack_groups(
        group,
        len(groups),
        id=ids,
        home=home,
        area=areas,
        team_area=np.bincount(team_key, areas)[team_key],
    )


def _areas_by_edges(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute cell areas for arrays of shape (point, frame). Frames with coincident points or lines yield a NaN.

    With its point as the origin, a cell is the intersection of the half-planes `normal . q <= offset`.
    """
    point_count, areas = len(x), np.zeros(x.shape)
    side_normal_x, side_normal_y = np.array([[-1.0, 1, 0, 0], [0, 0, -1, 1]])[
        :, :, None
    ].repeat(x.shape[1], axis=2)
    with np.errstate(all="ignore"):
        for site in range(point_count):
            dx, dy = (
                np.delete(x, site, axis=0) - x[site],
                np.delete(y, site, axis=0) - y[site],
            )
            squared_dist = dx * dx + dy * dy
            squared_dist[squared_dist < MIN_DISTANCE**2] = np.nan
            normal_x, normal_y = np.concatenate([dx, side_normal_x]), np.concatenate(
                [dy, side_normal_y]
            )
            offset = np.concatenate(
                [
                    squared_dist / 2,
                    [x[site], FIELD_LENGTH - x[site], y[site], FIELD_WIDTH - y[site]],
                ]
            )

            # A bisector adds the same triangle area to both its cells, so those with earlier points are already counted.
            edge_x, edge_y = normal_x[site:, None], normal_y[site:, None]
            projection_scale = offset[site:, None] / (edge_x * edge_x + edge_y * edge_y)
            slack = offset - projection_scale * edge_x * normal_x
            slack -= projection_scale * edge_y * normal_y
            slope = edge_x * normal_y
            slope -= edge_y * normal_x
            edge_idx = np.arange(len(slack))
            slack[edge_idx, site + edge_idx] = 1
            intersection, signed_inf = np.divide(slack, slope, out=slack), np.copysign(
                np.inf, -slope, out=slope
            )
            length = np.maximum(intersection, signed_inf).min(axis=1) - np.minimum(
                intersection, signed_inf
            ).max(axis=1)
            triangle_areas = np.maximum(length, 0) * offset[site:] / 2
            areas[site] += triangle_areas.sum(axis=0)
            areas[site + 1 :] += triangle_areas[: point_count - site - 1]
    return areas


def _areas_by_clipping(
    group: np.ndarray, points: np.ndarray, wanted: np.ndarray, with_rivals: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each `wanted` point's cell area within its group and, if `with_rivals`, the index pairs that clipped it."""
    sizes = np.bincount(group)[group]
    offsets = np.searchsorted(group, group)
    areas = np.zeros(len(points))
    clip_pairs = [np.empty((2, 0), int)]
    for size in np.unique(sizes[wanted]):
        same_size_idx = np.flatnonzero(wanted & (sizes == size))
        batch_size = max(1, DISTANCES_PER_BATCH // size)
        for batch_idx in np.split(
            same_size_idx, range(batch_size, len(same_size_idx), batch_size)
        ):
            areas[batch_idx], batch_pairs = _cut_cells(
                points, batch_idx, offsets[batch_idx, None] + np.arange(size)
            )
            clip_pairs += batch_pairs if with_rivals else []
    return areas, np.hstack(clip_pairs)


def _cut_cells(
    points: np.ndarray, own: np.ndarray, neighbours: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Clip the cell of each point indexed by `own` against its row of `neighbours`.

    Returns the cell areas and the (point, neighbour) index pairs that clipped a cell. Vertices are relative to the
    cell's point, and shorter rows are padded by repeating their first vertex.
    """
    neighbours = np.take_along_axis(
        neighbours,
        np.abs(points[neighbours] - points[own, None]).argsort(axis=1),
        axis=1,
    )
    vertices = FIELD_CORNERS - points[own, None]
    areas = np.zeros(len(own))
    clip_pairs = []
    active_rows = np.arange(len(own))
    for rank in range(1, neighbours.shape[1]):
        displacement = points[neighbours[active_rows, rank]] - points[own[active_rows]]
        done = np.abs(displacement) >= 2 * np.abs(vertices).max(axis=1)
        areas[active_rows[done]] = _polygon_areas(vertices[done])
        active_rows = active_rows[~done]
        vertices = vertices[~done]
        displacement = displacement[~done, None]
        if not len(active_rows):
            break
        signed_dist = ((vertices - displacement / 2) * displacement.conj()).real
        needs_clip = (signed_dist > 0).any(axis=1)
        clip_pairs.append(
            np.array(
                [
                    own[active_rows[needs_clip]],
                    neighbours[active_rows[needs_clip], rank],
                ]
            )
        )
        clipped = _clip_polygons(vertices[needs_clip], signed_dist[needs_clip])
        vertices = np.hstack(
            [
                vertices,
                np.repeat(
                    vertices[:, :1], clipped.shape[1] - vertices.shape[1], axis=1
                ),
            ]
        )
        vertices[needs_clip] = clipped
    areas[active_rows] = _polygon_areas(vertices)
    return areas, clip_pairs


def _clip_polygons(vertices: np.ndarray, signed_dist: np.ndarray) -> np.ndarray:
    """Clip each convex polygon to the half-plane `signed_dist <= 0`, interpolating linearly along its edges."""
    next_vertices = np.roll(vertices, -1, axis=1)
    next_dist = np.roll(signed_dist, -1, axis=1)
    is_inside = signed_dist <= 0
    intersects = is_inside != (next_dist <= 0)
    intersections = vertices + (next_vertices - vertices) * (
        signed_dist / np.where(intersects, signed_dist - next_dist, 1)
    )
    shape = len(vertices), 2 * vertices.shape[1]
    candidates = np.stack([vertices, intersections], axis=2).reshape(shape)
    keep_mask = np.stack(
        [is_inside & (vertices != next_vertices), intersects], axis=2
    ).reshape(shape)
    vertex_counts = keep_mask.sum(axis=1, keepdims=True)
    first_vertex = np.take_along_axis(
        candidates, keep_mask.argmax(axis=1, keepdims=True), axis=1
    ) * (vertex_counts > 0)
    clipped = np.repeat(
        first_vertex, vertex_counts.max(initial=vertices.shape[1]), axis=1
    )
    clipped[np.arange(clipped.shape[1]) < vertex_counts] = candidates[keep_mask]
    return clipped


def _polygon_areas(vertices: np.ndarray) -> np.ndarray:
    relative_vertices = vertices - vertices[:, :1]
    return (
        np.abs(
            (relative_vertices[:, :-1].conj() * relative_vertices[:, 1:]).imag.sum(
                axis=1
            )
        )
        / 2
    )
