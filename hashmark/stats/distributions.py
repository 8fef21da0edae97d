"""Histograms, kernel densities, joint distributions and correlations.

Most of these functions scan their input twice, once to find its range, so pass a materialised or cached table.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    explode,
    greatest,
    least,
    lit,
    sequence,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from hashmark.conventions import TOLERANCE
from hashmark.functions.numeric import equal_width_bin, zero_if_tiny
from hashmark.operators.relational import explode_records, build_struct
from hashmark.operators.skew import broadcast_if_small
from hashmark.session import create_small_dataframe

Pairs = Sequence[tuple[str, str]]
Ranges = Mapping[str, tuple[float, float]]

# Number of bandwidths by which a density curve extends beyond the data range.
DENSITY_MARGIN = 3
NEGLIGIBLE_DENSITY = 1e-12


def compute_value_ranges(df: DataFrame, columns: Sequence[str]) -> Ranges:
    """Return (min, max) for each column that has at least one non-null value."""
    bounds = df.selectExpr(
        *[f"struct(min(`{name}`), max(`{name}`))" for name in columns]
    ).first()
    return {
        name: (float(low), float(high))
        for name, (low, high) in zip(columns, bounds)
        if low is not None
    }


def has_variance(column: str) -> Column:
    """Return an aggregate expression that is true if the column's range is at least `TOLERANCE`."""
    return F.max(column) - F.min(column) >= TOLERANCE


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Count rows in equal-width bins between the column's minimum and maximum, including empty bins."""
    ranges = compute_value_ranges(df, [column])
    low, high = ranges.get(column, (0.0, 0.0))
    if high - low < TOLERANCE:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    edges = [
        (index, low + index * width, low + index * width + width)
        for index in range(bins if ranges else 0)
    ]
    counts_df = df.groupBy(
        equal_width_bin(col(column), low, high, bins).alias("bin")
    ).count()
    bins_df = create_small_dataframe(
        df.sparkSession, edges, "bin int, bin_low double, bin_high double"
    )
    return bins_df.join(counts_df, "bin", "left").fillna({"count": 0})


def density(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), grid_size: int = 100
) -> DataFrame:
    """Estimate a Gaussian kernel density per column and group on an evenly spaced grid, using Scott's bandwidth.

    Values are pre-aggregated so the kernel is evaluated once per distinct value. A column that is constant
    within a group produces no curve.
    """
    curve_keys = [*by, "feature"]
    samples = explode_records(
        build_struct(feature=name, sample=col(name).cast("double")) for name in columns
    )
    samples_df = df.select(*by, samples).filter(col("sample").isNotNull())
    scott_bandwidth = stddev_samp("sample") * F.pow(count("*"), -1 / 5)
    curve_stats_df = samples_df.groupBy(*curve_keys).agg(
        count("*").alias("n"),
        scott_bandwidth.alias("bandwidth"),
        (F.min("sample") - DENSITY_MARGIN * scott_bandwidth).alias("start"),
        (F.max("sample") + DENSITY_MARGIN * scott_bandwidth).alias("end"),
        has_variance("sample").alias("varies"),
    )
    start = col("start")
    bandwidth = col("bandwidth")
    distance = (col("value") - col("sample")) / bandwidth
    kde = F.sum(col("count") * exp(-distance * distance / 2)) / (
        col("n") * bandwidth * math.sqrt(math.tau)
    )
    return (
        samples_df.groupBy(*curve_keys, "sample")
        .count()
        .join(broadcast_if_small(curve_stats_df.filter("varies")), curve_keys)
        .withColumn("point", explode(sequence(lit(0), lit(grid_size - 1))))
        .withColumn(
            "value", start + col("point") * (col("end") - start) / (grid_size - 1)
        )
        .groupBy(*curve_keys, "point", "value", "bandwidth", "n")
        .agg(zero_if_tiny(kde, NEGLIGIBLE_DENSITY).alias("density"))
        .select(*curve_keys, "point", "value", "density", "bandwidth", "n")
    )


def pairwise_histograms(
    df: DataFrame,
    pairs: Pairs,
    by: Sequence[str] = (),
    bins: int = 20,
    ranges: Ranges | None = None,
    means: Sequence[str] = (),
) -> DataFrame:
    """Compute a 2D histogram per column pair, with the row count and `means` column averages of each non-empty cell.

    Bins span `ranges`, which defaults to the data ranges. A null excludes a row only from pairs using that column.
    """
    columns = sorted({name for pair in pairs for name in pair})
    ranges = compute_value_ranges(df, columns) if ranges is None else ranges
    binned_df = df.withColumns(
        {
            f"{name}_bin": equal_width_bin(
                col(name), *ranges.get(name, (0.0, 0.0)), bins
            )
            for name in columns
        }
    )
    cells = explode_records(
        build_struct(
            feature_x=x, feature_y=y, bin_x=col(f"{x}_bin"), bin_y=col(f"{y}_bin")
        )
        for x, y in pairs
    )
    return (
        binned_df.select(*by, *means, cells)
        .dropna(subset=["bin_x", "bin_y"])
        .groupBy(*by, "feature_x", "feature_y", "bin_x", "bin_y")
        .agg(
            count("*").alias("count"),
            *[avg(name).alias(f"mean_{name}") for name in means],
        )
    )


def correlations(df: DataFrame, pairs: Pairs, by: Sequence[str] = ()) -> DataFrame:
    """Compute each pair's Pearson correlation over its `n` pairwise-complete rows; null if a column is constant."""
    pairs_df = df.select(
        *by,
        explode_records(
            build_struct(feature_x=x, feature_y=y, x=col(x) * 1.0, y=col(y) * 1.0)
            for x, y in pairs
        ),
    )
    both_non_null = col("x").isNotNull() & col("y").isNotNull()
    coefficient = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    clamped = greatest(lit(-1.0), least(lit(1.0), coefficient))
    return (
        pairs_df.withColumns({axis: when(both_non_null, col(axis)) for axis in "xy"})
        .groupBy(*by, "feature_x", "feature_y")
        .agg(
            count("x").alias("n"),
            when(has_variance("x") & has_variance("y"), clamped).alias("correlation"),
        )
    )
