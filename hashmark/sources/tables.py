"""Schemas and readers for the five raw tables that every dataset is built from."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from hashmark.conventions import PLAY

# The columns used by the jobs. The play-by-play feed is much wider; its other columns are ingested but unused.
SCHEMAS = {
    "games": """
        game_id bigint, season string, week bigint, game_date string, game_time_eastern string,
        home_score bigint, visitor_score bigint, home_team_abbr string, visitor_team_abbr string,
        home_display_name string, visitor_display_name string, stadium string, location string,
        stadium_type string, turf string, game_length string, game_weather string, temperature double,
        humidity double, wind_speed double, wind_direction string""",
    "players": """
        nfl_id bigint, first_name string, last_name string, position_abbr string, entry_year bigint,
        draft_round double, draft_number double, height string, weight bigint, college string""",
    "plays": """
        game_id bigint, play_id bigint, quarter bigint, game_clock string, down bigint, yards_to_go double,
        possession_team string, yardline_side string, yardline_number double, offense_formation string,
        personnel_offense string, defenders_in_the_box bigint, number_of_pass_rushers bigint,
        personnel_defense string, home_score_before_play bigint, visitor_score_before_play bigint,
        home_score_after_play bigint, visitor_score_after_play bigint, is_penalty boolean, is_st_play boolean,
        special_teams_play_type string, kick_return_yardage double, pass_length double, pass_result string,
        yards_after_catch double, play_result bigint, play_description string""",
    "tracking": """
        time timestamp_ntz, x double, y double, speed double, distance double, direction double, event string,
        nfl_id bigint, display_name string, jersey_number string, team string, frame_id bigint,
        game_id bigint, play_id bigint""",
    "play_by_play": """
        play_id bigint, game_id bigint, epa double, air_epa double, yac_epa double, comp_air_epa double,
        comp_yac_epa double, home_wp double""",
    "csv_manifest": "file_name string, table_name string",
    "csv_lines": "file_name string, line_no bigint, line string",
    "field_specs": """
        table_name string, column_no bigint, column_name string, csv_header string, declared_type string,
        is_required boolean""",
}
PER_PLAY_TABLES = ("plays", "tracking", "play_by_play")
RAW_TABLE_NAMES = ("games", "players", *PER_PLAY_TABLES)


def read_table(
    spark: SparkSession, folder: str, name: str, all_columns: bool = False
) -> DataFrame:
    """Read `<folder>/<name>.parquet` with its schema from `SCHEMAS`, or with the stored schema if `all_columns`."""
    reader = spark.read if all_columns else spark.read.schema(SCHEMAS[name])
    return reader.parquet(f"{folder}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The games, players, plays, tracking and play-by-play tables. Any of them may have duplicate rows or keys."""

    games: DataFrame
    players: DataFrame
    plays: DataFrame
    tracking: DataFrame
    play_by_play: DataFrame

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, all_columns: bool = False
    ) -> "RawTables":
        """Load each table from `<folder>/<name>.parquet` using `read_table`."""
        return cls(
            **{
                name: read_table(spark, folder, name, all_columns)
                for name in RAW_TABLE_NAMES
            }
        )

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> "RawTables":
        """Load the tables from a catalog database."""
        return cls(
            **{name: spark.table(f"{database}.{name}") for name in RAW_TABLE_NAMES}
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLE_NAMES}

    def of_plays(self, plays: DataFrame) -> "RawTables":
        """Return a copy with the per-play tables filtered to the given plays."""
        return replace(
            self,
            **{
                name: getattr(self, name).join(plays, PLAY, "left_semi")
                for name in PER_PLAY_TABLES
            },
        )
