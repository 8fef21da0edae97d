"""Streaming aggregations of sensor readings. Each micro-batch upserts only the rows it changes.

Late readings must not be dropped, so there is no watermark and the state store holds one entry per output row.
`build_session` therefore enables the RocksDB state store; do the same if you build your own session.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery

from hashmark.conventions import TRAJECTORY
from hashmark.operators.relational import min_aggs
from hashmark.operators.snapshots import is_tagged, phase_name
from hashmark.operators.tracking import is_identified_player, with_velocity
from hashmark.sources.incremental import KeyedTable
from hashmark.streaming.runner import start_stream

SNAPSHOT_KEYS = [*TRAJECTORY, "phase"]
PLAYER_LOAD_KEYS = ["game_id", "nfl_id", "interval_start"]


def maintain_event_snapshots(
    readings: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each player's event snapshots into a table keyed by `SNAPSHOT_KEYS`.

    Acceleration is omitted because it also depends on readings without an event tag.
    """
    snapshots_df = (
        with_velocity(readings.filter(is_identified_player() & is_tagged()))
        .groupBy(*TRAJECTORY, phase_name().alias("phase"))
        .agg(
            count("*").alias("tagged_rows"),
            F.min("frame_id").alias("frame"),
            *min_aggs(
                ["time", "x", "y", "speed", "direction", "velocity_x", "velocity_y"]
            ),
        )
    )
    return _upsert_changes(snapshots_df, table, interval)


def maintain_player_load(
    readings: DataFrame,
    table: KeyedTable,
    interval: str | None = None,
    window_duration: str = "5 minutes",
) -> StreamingQuery:
    """Start a stream that upserts each player's total distance and top speed per event-time window.

    The target table is keyed by `PLAYER_LOAD_KEYS`.
    """
    player_load_df = (
        readings.filter(is_identified_player())
        .groupBy(
            "game_id",
            "nfl_id",
            window("time", window_duration)["start"].alias("interval_start"),
        )
        .agg(
            count("*").alias("readings"),
            F.sum("distance").alias("total_distance"),
            F.max("speed").alias("top_speed"),
        )
    )
    return _upsert_changes(player_load_df, table, interval)


def _upsert_changes(
    aggregated_df: DataFrame, table: KeyedTable, interval: str | None
) -> StreamingQuery:
    return start_stream(
        aggregated_df,
        lambda batch_df, _: table.upsert(batch_df),
        table.path,
        interval,
        "update",
    )
