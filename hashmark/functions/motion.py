"""Velocity, acceleration, distances and angles on the field."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    cos,
    degrees,
    least,
    lit,
    pi,
    radians,
    sin,
    sqrt,
    when,
)

from hashmark.conventions import FRAMES_PER_SECOND
from hashmark.functions.numeric import round_half_up, zero_if_tiny


class Vector(NamedTuple):
    """A 2D position or direction, represented as a pair of columns."""

    x: Column
    y: Column

    @classmethod
    def named(cls, prefix: str = "") -> "Vector":
        """Create a vector from the columns `<prefix>x` and `<prefix>y`."""
        return cls(col(f"{prefix}x"), col(f"{prefix}y"))

    def length(self) -> Column:
        return sqrt(self.x * self.x + self.y * self.y)

    def towards(self, other: "Vector") -> "Vector":
        return Vector(other.x - self.x, other.y - self.y)


def velocity(speed: Column, heading: Column) -> Vector:
    """Convert a speed and heading to x and y velocity components."""
    angle = (heading + 90.0) * pi() / 180.0
    return Vector(zero_if_tiny(speed * cos(angle)), zero_if_tiny(speed * sin(angle)))


def acceleration(
    current: Column, previous: Column, frame_rate: float = FRAMES_PER_SECOND
) -> Column:
    """Return a velocity component's change per second, assuming readings one frame apart; 0 if either is null."""
    return coalesce(zero_if_tiny((current - previous) / (1 / frame_rate)), lit(0.0))


def seconds_between(
    start_frame: Column, end_frame: Column, frame_rate: float = FRAMES_PER_SECOND
) -> Column:
    """Return the signed time in seconds from `start_frame` to `end_frame`."""
    return (end_frame - start_frame) / frame_rate


def distance_yards(a: Vector, b: Vector) -> Column:
    """Return the Euclidean distance rounded to sensor precision (0.01 yards). Nearest-neighbour ties use this value."""
    return round_half_up(a.towards(b).length(), 2)


def signed_heading(start: Vector, end: Vector) -> Column:
    """Return the heading from `start` to `end`, between -270 and 90. Zero displacement is treated as along +x."""
    displacement = start.towards(end)
    return round_half_up(degrees(atan2(displacement.y, displacement.x)), 2) - 90.0


def positive_heading(heading: Column) -> Column:
    """Normalize a negative heading by adding 360 degrees."""
    return when(heading < 0, heading + 360.0).otherwise(heading)


def extrapolate(
    start: Column,
    speed: Column,
    accel: Column,
    seconds: Column,
    accel_factor: Column | float,
) -> Column:
    """Extrapolate a coordinate by `seconds`. Use `accel_factor` 0.5 for uniform acceleration, 0 for constant velocity."""
    return start + speed * seconds + accel * accel_factor * seconds * seconds


def heading_gap(a: Column, b: Column, wrap: bool = False) -> Column:
    """Return the absolute heading difference to 3 decimal places, e.g. 340 for 350 and 10, or 20 with `wrap`."""
    diff = F.abs(a - b)
    if wrap:
        diff = least(diff % 360.0, 360.0 - diff % 360.0)
    return round_half_up(diff, 3)


def speed_components(
    speed: Column, heading: Column, axis: Column, convert_degrees: bool
) -> tuple[Column, Column]:
    """Decompose a speed into components parallel and perpendicular to the heading `axis`.

    If `convert_degrees` is false, degrees are interpreted as radians and the components have no physical meaning.
    """
    angle = radians(heading - axis) if convert_degrees else heading - axis
    return zero_if_tiny(speed * cos(angle)), zero_if_tiny(speed * sin(angle))
