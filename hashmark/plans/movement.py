"""Player workload, speed and field occupancy aggregates over all tracking frames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    percentile_approx,
    try_divide,
    xxhash64,
)

from hashmark.conventions import FRAMES_PER_SECOND, PLAY, TRAJECTORY
from hashmark.functions.motion import Vector
from hashmark.operators.relational import explode_records, build_struct
from hashmark.operators.skew import (
    broadcast_if_small,
    apply_by_play_size,
    repartition_by_row_limit,
)
from hashmark.operators.tracking import is_identified_player, deduplicate_player_frames

# The rank error of percentile_approx is roughly the value count divided by this accuracy.
PERCENTILE_ACCURACY = 10_000
# Log2 of the number of HyperLogLog registers; 13 gives a standard error of about 1.2%.
HLL_LG_CONFIG_K = 13


def player_workload(tracking: DataFrame) -> DataFrame:
    """Aggregate play count, time, distance and speed per player and game, after deduplicating frames."""

    def aggregate_per_play(readings: DataFrame, oversized: bool) -> DataFrame:
        return (
            deduplicate_player_frames(
                repartition_by_row_limit(readings, oversized), ["distance", "speed"]
            )
            .groupBy(*TRAJECTORY)
            .agg(
                count("*").alias("frames"),
                F.sum("distance").alias("distance"),
                F.sum("speed").alias("speed_sum"),
                count("speed").alias("speed_count"),
                F.max("speed").alias("top_speed"),
            )
        )

    return (
        apply_by_play_size(tracking, aggregate_per_play)
        .groupBy("game_id", "nfl_id")
        .agg(
            count("*").alias("play_count"),
            F.sum("frames").alias("frame_count"),
            (F.sum("frames") / FRAMES_PER_SECOND).alias("seconds"),
            F.sum("distance").alias("total_distance"),
            try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("mean_speed"),
            F.max("top_speed").alias("top_speed"),
        )
    )


def speed_percentiles(
    motion: DataFrame, roster: DataFrame, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate speed and acceleration percentiles per position group from `kinematics`.

    Each task partially aggregates its rows into mergeable sketches, so large groups do not cause skew.
    """
    measures = {"speed": col("speed"), "acceleration": Vector.named("accel_").length()}
    quantiles = [percent / 100 for percent in percents]
    group_percentiles = (
        motion.join(
            broadcast_if_small(roster.select("nfl_id", "position_group")), "nfl_id"
        )
        .groupBy("position_group")
        .agg(
            *[count(value).alias(f"{name}_n") for name, value in measures.items()],
            *[
                percentile_approx(value, quantiles, PERCENTILE_ACCURACY).alias(name)
                for name, value in measures.items()
            ],
        )
    )
    estimates = explode_records(
        build_struct(
            measure=name, percent=percent, n=col(f"{name}_n"), estimate=col(name)[index]
        )
        for name in measures
        for index, percent in enumerate(percents)
    )
    return group_percentiles.select("position_group", estimates).filter(col("n") > 0)


def field_cell_traffic(tracking: DataFrame) -> DataFrame:
    """Count readings and estimate distinct players and plays for each occupied one-yard grid cell."""
    return (
        tracking.filter(
            is_identified_player() & col("x").isNotNull() & col("y").isNotNull()
        )
        .groupBy(floor("x").alias("cell_x"), floor("y").alias("cell_y"))
        .agg(
            count("*").alias("readings"),
            _estimate_distinct_count(col("nfl_id")).alias("player_estimate"),
            _estimate_distinct_count(xxhash64(*PLAY)).alias("play_estimate"),
        )
    )


def _estimate_distinct_count(value: Column) -> Column:
    # An unmerged sketch's estimate depends on update order. Union it with itself to make the estimate deterministic.
    sketch = hll_sketch_agg(value, HLL_LG_CONFIG_K)
    return hll_sketch_estimate(hll_union(sketch, sketch))
