"""Player attributes: height, position group and side of the ball."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from hashmark.functions.text import categorize

# Maps each position group to its roster position codes.
POSITION_GROUPS = {
    "QB": ("QB",),
    "SKILL": ("RB", "WR", "FB", "TE"),
    "OL": ("T", "G", "C"),
    "DL": ("DT", "DE", "NT"),
    "LB": ("LB", "MLB", "OLB", "ILB"),
    "DB": ("DB", "CB", "SS", "FS"),
    "ST": ("K", "P", "LS"),
}


def height_inches(height: Column) -> Column:
    """Parse a height such as `6'02"` or `6-2` into inches; null for unsupported formats such as `6'2"` or `6 ft 2`."""
    return height.substr(1, 1).try_cast("bigint") * 12 + height.substr(3, 2).try_cast(
        "bigint"
    )


def position_group(position: Column) -> Column:
    """Map a position code to its group by exact match, defaulting to `OTHER`."""
    return coalesce(categorize(position, POSITION_GROUPS), lit("OTHER"))


def player_side(team: Column, possession_team: Column, home_team: Column) -> Column:
    """Classify a `home` or `away` player as `offense` or `defense`; `other` if the side cannot be determined."""
    has_possession = when(
        team.isin("home", "away"), (team == "home") == (possession_team == home_team)
    )
    return (
        when(has_possession, "offense")
        .when(~has_possession, "defense")
        .otherwise("other")
    )
