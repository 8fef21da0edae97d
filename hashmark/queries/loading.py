"""Ingestion queries for an archived delivery. Loads write to a scratch database and return the written data."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.jobs import features, loading
from hashmark.plans import views
from hashmark.sources.catalog import Database
from hashmark.sources.delivery import ArchivedDelivery
from hashmark.sources.inference import read_lossless
from hashmark.sources.tables import RawTables

FEED_COLUMNS = """
    play_id game_id home_team away_team posteam defteam yardline_100 game_date game_seconds_remaining drive qtr down
    time yrdln ydstogo description play_type yards_gained pass_length air_yards yards_after_catch timeout
    score_differential td_prob ep epa air_epa yac_epa comp_air_epa comp_yac_epa home_wp wpa interception touchdown
    complete_pass passer_player_id passer_player_name receiver_player_name lateral_sack_player_id penalty_yards
    penalty_type defensive_extra_point_conv""".split()

VIEW_GAME_COUNTS_SQL = """
    SELECT '{view}' AS view_name, game_id, count(*) AS player_rows,
        count(DISTINCT play_id) AS play_count, count(DISTINCT nfl_id) AS player_count
    FROM {view}
    GROUP BY game_id"""


def load_games(spark: SparkSession, folder: str) -> DataFrame:
    """Load the game files into the typed games table."""
    return _load_delivered_table(spark, folder, "games")


def load_players(spark: SparkSession, folder: str) -> DataFrame:
    """Load the roster files into the typed players table."""
    return _load_delivered_table(spark, folder, "players")


def load_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Load the play files into the typed plays table."""
    return _load_delivered_table(spark, folder, "plays")


def load_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sensor files, whose schemas vary, into the typed tracking table."""
    return _load_delivered_table(spark, folder, "tracking")


def load_play_by_play(spark: SparkSession, folder: str) -> DataFrame:
    """Load all 256 columns of the play-by-play feed into its typed table, and return the commonly used columns."""
    return _load_delivered_table(spark, folder, "play_by_play").select(*FEED_COLUMNS)


def load_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load all five raw tables, and count their files, rows and incomplete rows."""
    delivery = ArchivedDelivery.in_folder(spark, folder)
    return loading.build_load_report(
        delivery, loading.load_all(delivery, Database.scratch(spark, "raw"))
    )


def load_inferred_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load all five raw tables with inferred schemas, keeping undeclared columns, and profile every written column."""
    delivery = ArchivedDelivery.in_folder(spark, folder)
    database = Database.scratch(spark, "raw")
    loading.create_tables(database, delivery.specs)
    return loading.load_inferred(delivery, database)


def tracking_as_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sensor files losslessly with an inferred schema, keeping undeclared columns."""
    return read_lossless(ArchivedDelivery.in_folder(spark, folder), "tracking")


def files_to_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write all feature tables from the delivered files, and return `expected_completion`."""
    database = Database.scratch(spark, "features")
    features.files_to_features(ArchivedDelivery.in_folder(spark, folder), database)
    return database.table("expected_completion")


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the pass and run views, and query them with SQL for row, play and player counts per game."""
    statement = " UNION ALL ".join(
        VIEW_GAME_COUNTS_SQL.format(view=view) for view in views.VIEWS
    )
    return views.run_sql(
        RawTables.in_folder(spark, folder, all_columns=True), statement
    )


def _load_delivered_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    delivery = ArchivedDelivery.in_folder(spark, folder)
    database = Database.scratch(spark, "raw")
    database.create_table(table, delivery.specs[table].schema)
    return loading.load_table(delivery, database, table)
