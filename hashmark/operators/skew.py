"""Data skew handling that keeps tasks small when a few keys hold much of the data.

Sensor readings are partitioned by play, never by game, because one game can hold a large fraction of all rows.
A play normally has about a thousand rows, so one shuffle by play can serve every downstream window, aggregate and
join. That size is not guaranteed, though: a sensor may be left running, or a reading may be re-sent indefinitely.
Group sizes are therefore checked first, and oversized plays are processed across multiple tasks.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from hashmark.conventions import PLAY
from hashmark.operators.relational import null_safe_join
from hashmark.sources.folders import materialize

SkewAwareTransform = Callable[[DataFrame, bool], DataFrame]

MAX_BROADCAST_ROWS = 100_000

# Oversized groups for each DataFrame still in use, cached by grouping keys and row limit.
_OVERSIZED_GROUPS_CACHE: WeakKeyDictionary[DataFrame, dict[tuple, DataFrame | None]] = (
    WeakKeyDictionary()
)


class RowLimit(NamedTuple):
    """A session setting for the maximum number of rows per task. It does not affect results."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Distributing a play across tasks is cheap, so its limit is low. Range-partitioning a window costs a second shuffle
# and a materialized copy.
PLAY_ROW_LIMIT = RowLimit("spark.hashmark.maxPlayRows", 250_000)
WINDOW_ROW_LIMIT = RowLimit("spark.hashmark.maxWindowRows", 5_000_000)
# Sorting or merging this many readings takes about 100 MB, regardless of the number of groups.
TASK_ROW_LIMIT = RowLimit("spark.hashmark.rowsPerTask", 400_000)


def apply_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: RowLimit, transform: SkewAwareTransform
) -> DataFrame:
    """Apply `transform(df, oversized)` separately to groups within the limit and any above it, then union the results.

    The size check reads only the key columns and is cached across transforms on the same DataFrame. The transform
    must return the same rows for either value of `oversized`.
    """
    oversized_keys_df = _find_oversized_groups(df, tuple(keys), limit.of(df))
    if oversized_keys_df is None:
        return transform(df, False)
    normal_df, oversized_df = (
        null_safe_join(df, oversized_keys_df, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return transform(normal_df, False).unionByName(transform(oversized_df, True))


def apply_by_play_size(
    readings_df: DataFrame, transform: SkewAwareTransform
) -> DataFrame:
    """Apply a transform separately to normal and oversized plays. See `apply_by_group_size`."""
    return apply_by_group_size(readings_df, PLAY, PLAY_ROW_LIMIT, transform)


def repartition_by_play(readings_df: DataFrame, oversized: bool) -> DataFrame:
    """Repartition by play. Oversized plays keep their partitioning to allow partial aggregation before any shuffle."""
    return readings_df if oversized else readings_df.repartition(*PLAY)


def repartition_by_row_limit(
    df: DataFrame, oversized: bool, keys: Sequence[str] = PLAY
) -> DataFrame:
    """Like `repartition_by_play`, but scale the partition count with the row count for steps that hold rows in memory.

    Adaptive query execution sizes partitions by compressed bytes, which greatly underestimates the size of readings,
    so the row count is used instead. A table that is already bucketed by the keys keeps its buckets.
    """
    if oversized:
        return df
    spark = df.sparkSession
    repartitioned_df = df.repartition(*keys)
    parallelism = spark.sparkContext.defaultParallelism
    target_partitions = df.count() / TASK_ROW_LIMIT.of(df)
    if target_partitions <= min(
        parallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    ):
        return repartitioned_df
    if (
        "Exchange"
        not in repartitioned_df._jdf.queryExecution().executedPlan().toString()
    ):
        return repartitioned_df
    return df.repartition(math.ceil(target_partitions), *keys)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salted: bool
) -> DataFrame:
    """Inner join to a lookup table with few rows per key. With `salted`, salt the join keys to mitigate skew."""
    if not salted:
        return df.join(lookup_df, list(keys))
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matched_lookup_df = lookup_df.join(
        df.select(*keys).distinct(), list(keys), "left_semi"
    )
    replicated_df = matched_lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return (
        df.withColumn("_salt", spark_partition_id() % num_salts)
        .join(replicated_df, [*keys, "_salt"])
        .drop("_salt")
    )


def with_hash_join_hint(keys_df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint, unless the estimated size allows a broadcast join, which the hint would prevent."""
    broadcast_threshold = (
        keys_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = (
        keys_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        keys_df
        if estimated_bytes <= broadcast_threshold
        else keys_df.hint("shuffle_hash")
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Eagerly evaluate a narrow lookup table before a join, and mark it for broadcast if it has few rows.

    Spark greatly overestimates the size of an aggregate and would start shuffling the large side. A large lookup is
    materialized instead, because adaptive query execution can only split a skewed key in a join between plain tables.
    """
    return _broadcast_or_materialize(
        lookup_df, lookup_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    )


def _broadcast_or_materialize(
    lookup_df: DataFrame, collected_rows: pa.Table
) -> DataFrame:
    if collected_rows.num_rows > MAX_BROADCAST_ROWS:
        return materialize(lookup_df, "lookup")
    return broadcast(
        lookup_df.sparkSession.createDataFrame(collected_rows, lookup_df.schema)
    )


def _find_oversized_groups(
    df: DataFrame, keys: tuple[str, ...], max_rows: int
) -> DataFrame | None:
    """Return the keys of all groups with more than `max_rows` rows, without truncation, or None if there are none."""
    cache = _OVERSIZED_GROUPS_CACHE.setdefault(df, {})
    if (keys, max_rows) not in cache:
        oversized_keys_df = (
            df.groupBy(*keys)
            .agg(count("*").alias("_rows"))
            .filter(col("_rows") > max_rows)
            .drop("_rows")
        )
        collected_keys = oversized_keys_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
        cache[keys, max_rows] = (
            _broadcast_or_materialize(oversized_keys_df, collected_keys)
            if collected_keys.num_rows
            else None
        )
    return cache[keys, max_rows]
