"""Unsupervised clustering of routes by shape."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hashmark.conventions import FIELD_WIDTH, TRAJECTORY
from hashmark.ml.clusters import assign_clusters
from hashmark.sources.folders import materialize

NUM_ROUTE_TYPES = 10
NUM_SHAPE_POINTS = 10
AXES = ("depth", "inward")
SHAPE_COLUMNS = [
    f"{axis}_{point}" for axis in AXES for point in range(1, NUM_SHAPE_POINTS + 1)
]


def route_shapes(routes: DataFrame) -> DataFrame:
    """Interpolate each runner's displacement from the start at every tenth of the route's duration.

    Runners need at least two points in `oriented_routes`. `depth_<n>` is measured downfield and `inward_<n>`
    towards the far sideline, so mirrored routes have identical features.
    """
    points = materialize(routes.filter(col("x_rel").isNotNull()), "routes")
    frame = col("frame_id")
    point = struct(frame, col("x_rel").alias("depth"), col("y").alias("inward"))
    endpoints = points.groupBy(*TRAJECTORY).agg(
        F.min(point).alias("first"), F.max(frame).alias("last_frame")
    )
    start = col("first")
    duration = col("last_frame") - col("first.frame_id")
    endpoints = materialize(endpoints.filter(duration > 0), "route-ends")

    def interpolate_displacement(axis: str, step: int) -> Column:
        target_frame = start["frame_id"] + duration * step / NUM_SHAPE_POINTS
        before = F.max(when(frame <= target_frame, point))
        after = F.min(when(frame >= target_frame, point))
        weight = zeroifnull(
            try_divide(
                target_frame - before["frame_id"],
                after["frame_id"] - before["frame_id"],
            )
        )
        delta = before[axis] + weight * (after[axis] - before[axis]) - start[axis]
        return (
            delta
            if axis == "depth"
            else when(start[axis] > FIELD_WIDTH / 2, 0 - delta).otherwise(delta)
        )

    shape_aggs = [
        interpolate_displacement(axis, step)
        for axis in AXES
        for step in range(1, NUM_SHAPE_POINTS + 1)
    ]
    by_runner = points.join(endpoints, TRAJECTORY).groupBy(
        *TRAJECTORY, "first", "last_frame"
    )
    return by_runner.agg(
        *[value.alias(name) for name, value in zip(SHAPE_COLUMNS, shape_aggs)]
    ).select(*TRAJECTORY, *SHAPE_COLUMNS)


def cluster_routes(shapes: DataFrame) -> DataFrame:
    """Assign each shape a `route_type` using k-means, and add its Euclidean `distance` to the cluster centroid."""
    shapes = materialize(shapes, "shapes")
    clustered = materialize(
        shapes.withColumn(
            "route_type", assign_clusters(shapes, SHAPE_COLUMNS, NUM_ROUTE_TYPES)
        ),
        "route-types",
    )
    centroids = clustered.groupBy("route_type").agg(
        array(*map(avg, SHAPE_COLUMNS)).alias("mean")
    )
    distance = sqrt(
        sum(
            (col(name) - col("mean")[index]) ** 2
            for index, name in enumerate(SHAPE_COLUMNS)
        )
    )
    return clustered.join(broadcast(centroids), "route_type").select(
        *clustered.columns, distance.alias("distance")
    )


def route_type_summary(clustered: DataFrame) -> DataFrame:
    """Compute the route count, completion rate and mean path for each route type."""
    mean_paths = [
        array(*[avg(name) for name in SHAPE_COLUMNS if name.startswith(axis)]).alias(
            f"mean_{axis}"
        )
        for axis in AXES
    ]
    completion_rate = avg("pass_complete_flag").alias("completion_rate")
    return clustered.groupBy("route_type").agg(
        count("*").alias("routes"), completion_rate, *mean_paths
    )
