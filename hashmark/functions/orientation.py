"""Positions and motion relative to the direction of attack.

`attack` is +1 when the offence moves towards x = 120 and -1 when it moves towards x = 0. y is never mirrored.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, least, when

from hashmark.conventions import FIELD_LENGTH, FIELD_WIDTH


def attack_direction_from_quarterback(position: Column, snap_heading: Column) -> Column:
    """Infer attack direction from the quarterback's heading at the snap; null for other players or a null heading."""
    return when(
        position == "QB", when(snap_heading > 180, 1).when(snap_heading <= 180, -1)
    )


def attack_direction_from_drop_back(snap_ball_x: Column, pass_ball_x: Column) -> Column:
    """Infer attack direction as opposite to the ball's displacement from snap to throw, defaulting to -1 if unknown."""
    return when(snap_ball_x > pass_ball_x, 1).otherwise(-1)


def yards_downfield(x: Column, origin_x: Column, attack: Column) -> Column:
    """Return the signed distance from `origin_x` to `x` in the direction of attack."""
    return (x - origin_x) * attack


def oriented_heading(heading: Column, attack: Column, wrap: bool = False) -> Column:
    """Normalize a heading so the offence attacks x = 120. Rotating a heading of 180 returns null, or 0 with `wrap`."""
    wraps_around = heading >= 180 if wrap else heading > 180
    rotated = when(wraps_around, heading - 180).when(heading < 180, heading + 180)
    return when(attack > 0, heading).otherwise(rotated)


def endline_distance(
    x: Column, attack: Column, field_length: float = FIELD_LENGTH
) -> Column:
    """Return the distance in yards to the back of the opponent's end zone."""
    return when(attack > 0, field_length - x).otherwise(x)


def sideline_distance(y: Column, field_width: float = FIELD_WIDTH) -> Column:
    """Return the distance in yards to the nearest sideline; negative when out of bounds."""
    return least(y, field_width - y)


def yard_cell(coordinate: Column) -> Column:
    """Return the lower bound of the one-yard grid cell containing the coordinate."""
    return floor(coordinate).cast("double")
