"""Matchups between the targeted receiver and the nearest defender."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, struct, when

from hashmark.conventions import PLAY
from hashmark.functions.motion import heading_gap
from hashmark.functions.numeric import round_half_up
from hashmark.functions.text import read_integer
from hashmark.operators.dimensions import EPA_COLUMNS

MATCHUP_PHASES = ("pass", "arrived")
MOTION_COLUMNS = (
    "x_rel",
    "y",
    "speed",
    "direction_rel",
    "velocity_x_rel",
    "velocity_y",
    "accel_x_rel",
    "accel_y",
)
MEASURE_COLUMNS = [
    f"{phase}_{name}" for phase in MATCHUP_PHASES for name in MOTION_COLUMNS
]


def build_matchups(
    passes: DataFrame, player_columns: Sequence[str], play_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per targeted receiver and defender pair for each play in `passes_enhanced`.

    Each play has one row unless players tie for nearest. `player_columns` appear as `rec_*` and `def_*`, and
    `play_columns` come from the receiver's row. Aggregating the few flagged rows evaluates `passes` once, whereas a
    self-join would compute it twice.
    """
    is_receiver = col("targeted_receiver_flag") == 1
    is_defender = col("targeted_defender_flag") == 1
    targeted_players = (
        passes.filter(is_receiver | is_defender)
        .groupBy(*PLAY)
        .agg(
            collect_list(
                when(is_receiver, struct(*player_columns, *play_columns))
            ).alias("receivers"),
            collect_list(when(is_defender, struct(*player_columns))).alias("defenders"),
        )
    )
    pairs = targeted_players.withColumn("receiver", explode("receivers")).withColumn(
        "defender", explode("defenders")
    )
    receiver_columns, defender_columns = (
        [f"{role}_{name}" for name in player_columns] for role in ("rec", "def")
    )
    return pairs.select(*PLAY, "receiver.*", "defender.*").toDF(
        *PLAY, *receiver_columns, *play_columns, *defender_columns
    )


def relative_speed(passes: DataFrame, wrap: bool = False) -> DataFrame:
    """Return both players' motion at the throw and at arrival, with receiver-minus-defender differences (63 columns).

    Measures and their differences are each rounded to 3 decimal places. Heading differences are absolute, and are
    wrapped to the smaller angle only when `wrap` is true.
    """
    identity_columns = ["nfl_id", "display_name", "jersey_number"]
    outcome_columns = ["time_to_pass", "pass_complete_flag", *EPA_COLUMNS]
    cleaned_columns = {
        name: read_integer(name) for name in ("rec_jersey_number", "def_jersey_number")
    }
    differences = {}
    for name in MEASURE_COLUMNS:
        receiver = col(f"rec_{name}")
        defender = col(f"def_{name}")
        cleaned_columns |= {
            f"rec_{name}": round_half_up(receiver, 3),
            f"def_{name}": round_half_up(defender, 3),
        }
        is_heading = name.endswith("direction_rel")
        differences[f"diff_{name}"] = (
            heading_gap(receiver, defender, wrap)
            if is_heading
            else round_half_up(receiver - defender, 3)
        )
    return (
        build_matchups(passes, [*identity_columns, *MEASURE_COLUMNS], outcome_columns)
        .withColumns(cleaned_columns)
        .withColumns(differences)
    )


def compute_heading_differences(passes: DataFrame) -> DataFrame:
    """Compute the smallest angle (0 to 180 degrees) between the receiver's and the defender's headings."""
    pairs = build_matchups(
        passes, ["nfl_id", *(f"{phase}_direction" for phase in MATCHUP_PHASES)]
    )
    heading_gaps = {
        f"{phase}_heading_gap": heading_gap(
            pairs[f"rec_{phase}_direction"], pairs[f"def_{phase}_direction"], True
        )
        for phase in MATCHUP_PHASES
    }
    return pairs.withColumns(heading_gaps).select(
        *PLAY, "rec_nfl_id", "def_nfl_id", *heading_gaps
    )
