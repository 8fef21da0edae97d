"""Lag values and running sums within ordered groups of any size.

A window function processes each group in a single task. With `check_size`, groups that exceed the window row limit are
range-partitioned instead. The window is applied to each partition, and one summary row per partition propagates values
across the boundaries. Order columns sort ascending, nulls first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    max_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from hashmark.operators.skew import WINDOW_ROW_LIMIT, apply_by_group_size
from hashmark.sources.folders import materialize

_RANGE_PARTITION_KEYS = ["_group", "_slice"]

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    check_size: bool = True,
) -> DataFrame:
    """Add `lag_<column>` with the value from the group's previous row, or null for its first row."""

    def add_lags(subset_df: DataFrame, oversized: bool) -> DataFrame:
        if oversized:
            return _with_partitioned_lag(subset_df, keys, order, columns)
        window = Window.partitionBy(*keys).orderBy(*order)
        return subset_df.withColumns(
            {f"lag_{name}": lag(name).over(window) for name in columns}
        )

    return (
        apply_by_group_size(df, keys, WINDOW_ROW_LIMIT, add_lags)
        if check_size
        else add_lags(df, False)
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    check_size: bool = True,
) -> DataFrame:
    """Add `running_<column>`, the cumulative sum through the current row, and `total_<column>`, the group total.

    The summed columns must not contain nulls.
    """

    def add_sums(subset_df: DataFrame, oversized: bool) -> DataFrame:
        if oversized:
            return _with_partitioned_running_sums(subset_df, keys, order, columns)
        window = Window.partitionBy(*keys).orderBy(*order)
        running_sums = _window_sums(
            "running", columns, window.rowsBetween(*_CUMULATIVE_FRAME)
        )
        return subset_df.withColumns(
            running_sums
            | _window_sums("total", columns, window.rowsBetween(*_UNBOUNDED_FRAME))
        )

    return (
        apply_by_group_size(df, keys, WINDOW_ROW_LIMIT, add_sums)
        if check_size
        else add_sums(df, False)
    )


def _with_partitioned_lag(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    partitioned_df = _assign_range_partitions(df, keys, order)
    values = struct(*columns)
    boundary_df = (
        partitioned_df.groupBy(*_RANGE_PARTITION_KEYS)
        .agg(max_by(values, struct(*order)).alias("_last"))
        .select(
            *_RANGE_PARTITION_KEYS,
            lag("_last")
            .over(Window.partitionBy("_group").orderBy("_slice"))
            .alias("_carried"),
        )
    )
    lag_values = coalesce(
        lag(values).over(Window.partitionBy(*_RANGE_PARTITION_KEYS).orderBy(*order)),
        "_carried",
    )
    return (
        partitioned_df.join(boundary_df, _RANGE_PARTITION_KEYS)
        .withColumn("_previous", lag_values)
        .select(
            *df.columns,
            *[col("_previous")[name].alias(f"lag_{name}") for name in columns],
        )
    )


def _with_partitioned_running_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    partitioned_df = _assign_range_partitions(df, keys, order)
    group_window = Window.partitionBy("_group").orderBy("_slice")
    offsets = _window_sums(
        "_earlier", columns, group_window.rowsBetween(*_PRECEDING_FRAME)
    )
    totals = _window_sums("total", columns, group_window.rowsBetween(*_UNBOUNDED_FRAME))
    subtotals_df = partitioned_df.groupBy(*_RANGE_PARTITION_KEYS).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    offsets_df = subtotals_df.withColumns(offsets | totals).drop(*columns)
    partition_window = (
        Window.partitionBy(*_RANGE_PARTITION_KEYS)
        .orderBy(*order)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    running_sums = {
        f"running_{name}": zeroifnull(f"_earlier_{name}")
        + F.sum(name).over(partition_window)
        for name in columns
    }
    return (
        partitioned_df.join(offsets_df, _RANGE_PARTITION_KEYS)
        .withColumns(running_sums)
        .select(*df.columns, *running_sums, *totals)
    )


def _window_sums(
    prefix: str, columns: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    return {f"{prefix}_{name}": F.sum(name).over(window) for name in columns}


def _assign_range_partitions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a `_group` key and a `_slice` partition ID that is non-decreasing in sort order.

    Range boundaries are sampled, so the result is materialized to keep them stable. Using the source partition ID as
    the last sort key lets even identical rows be split across partitions. `_group` is a struct so that joins on it
    also match null keys.
    """
    partitioned_df = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        *keys, *order, "_source"
    )
    materialized_df = materialize(
        partitioned_df.drop("_source").withColumn("_slice", spark_partition_id()),
        "slices",
    )
    return materialized_df.withColumn("_group", struct(*keys))
