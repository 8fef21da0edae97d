"""Game situation expressions: play key, clock, field position and personnel."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

QUARTERS = 4
QUARTER_SECONDS = 900

# Position groups that only appear in the offensive personnel string for non-conventional groupings.
UNUSUAL_PERSONNEL = ("OL", "DL", "LB", "DB")


def play_key(game_id: Column, play_id: Column) -> Column:
    """Build a single-column play key in the format `<game>-<play>`."""
    return concat(game_id.cast("string"), lit("-"), play_id.cast("string"))


def quarter_seconds(clock: Column) -> Column:
    """Return the seconds remaining in the quarter; null unless the clock starts with a zero-padded `MM:SS`."""
    return clock.substr(1, 2).try_cast("bigint") * 60 + clock.substr(4, 2).try_cast(
        "bigint"
    )


def game_seconds(quarter: Column, clock: Column) -> Column:
    """Return the seconds remaining in regulation; zero or negative in overtime."""
    return (QUARTERS - quarter) * QUARTER_SECONDS + quarter_seconds(clock)


def yards_to_goal(side: Column, possession_team: Column, yardline: Column) -> Column:
    """Return the distance in yards from the ball to the opponent's goal line. A null `side` means midfield."""
    return (
        when(side.isNull(), 50.0)
        .when(side == possession_team, 100.0 - yardline)
        .otherwise(yardline)
    )


def personnel_type(personnel: Column) -> Column:
    """`non-conventional` if the offence lists linemen or defenders, else `conventional`."""
    return when(
        personnel.rlike("|".join(UNUSUAL_PERSONNEL)), "non-conventional"
    ).otherwise("conventional")
