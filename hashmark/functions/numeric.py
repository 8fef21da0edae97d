"""Rounding and arithmetic with floating-point tolerance."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, least, lit, try_divide, when

from hashmark.conventions import TOLERANCE


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half away from zero, using the binary value rather than its shortest decimal representation."""
    scale = 10.0**decimals
    return F.round(value * scale) / scale


def zero_if_tiny(value: Column, tolerance: float = TOLERANCE) -> Column:
    """Zero out floating-point noise, such as the cosine of a right angle evaluating to 6e-17."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return is_true(condition).cast("int")


def equal_width_bin(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the zero-based bin index of a value.

    The last bin includes `high`. A value within tolerance of an edge counts as on it, and a zero-width range is one bin.
    """
    position = (
        num_bins * (value - low) / (high - low) if high - low >= TOLERANCE else lit(0.0)
    )
    return when(
        value.isNotNull(), least(floor(position + TOLERANCE), lit(num_bins - 1))
    ).cast("int")
