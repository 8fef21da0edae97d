"""Tests for reading CSV files from disk and for creating and replacing catalog tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from hashmark.jobs import loading
from hashmark.queries.loading import load_tracking, tracking_as_delivered
from hashmark.sources.catalog import Database, MissingTableError
from hashmark.sources.folders import get_shared_folder
from hashmark.sources.inference import read_lossless
from tests import league
from tests.support import assert_same_rows, get_data_dir, table


def test_csv_write_and_load_round_trip(spark, tmp_path, specs):
    rows = league.make_edge_case_league()
    delivery = league.write_delivery(
        spark, tmp_path / "in [1] ü", league.build_csv_files(rows, specs), specs
    )
    loaded_tables = loading.load_all(
        delivery, Database.scratch(spark, "test")
    ).by_name()
    for name, expected_df in league.create_raw_tables(spark, rows).by_name().items():
        assert loaded_tables[name].columns == specs[name].schema.names
        assert_same_rows(loaded_tables[name].select(*expected_df.columns), expected_df)


def test_large_file_is_partitioned_and_header_is_skipped_once(
    spark, configure, tmp_path, specs
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    lines = [
        "\N{BYTE ORDER MARK}Weight,nflId",
        *(f"{n + 1},{n}" for n in range(2000)),
        "Weight,nflId",
    ]
    players_df = league.write_delivery(
        spark, tmp_path, {"big.csv": ("players", lines)}, specs
    ).read("players")
    assert players_df.rdd.getNumPartitions() > 5
    expected_df = table(
        spark, "players", [{}, *({"nfl_id": n, "weight": n + 1} for n in range(2000))]
    )
    assert_same_rows(players_df, expected_df)


def test_read_lossless_preserves_all_values_and_columns(spark, tmp_path, specs):
    files = {
        "a.csv": (
            "players",
            ["nflId,Weight,export.batch,weight", "1,215 lb,3,TRUE", "2,NA,4.5,false"],
        ),
        "b.csv": ("players", ["Weight,nflId", "200,3"]),
    }
    players_df = read_lossless(
        league.write_delivery(spark, tmp_path, files, specs), "players"
    )
    assert players_df.columns == [
        *specs["players"].schema.names,
        "export.batch",
        "weight_",
        "surplus_fields",
    ]
    values = sorted(
        players_df.select("nfl_id", "weight", "`export.batch`", "weight_").collect()
    )
    assert values == [
        (1, "215 lb", 3.0, True),
        (2, None, 4.5, False),
        (3, "200", None, None),
    ]


def test_read_lossless_preserves_precision_leading_zeros_and_extra_fields(
    spark, tmp_path, specs
):
    lines = [
        "nflId,jersey,flag,fine,tiny,a`b,a`b",
        "9007199254740993,07, true,0.10000000000000000001,1e-25,1,2,more,3",
    ]
    files = {"a.csv": ("players", [*lines, "12.0,00,FALSE,0.5,2.5"])}
    players_df = read_lossless(
        league.write_delivery(spark, tmp_path, files, specs), "players"
    )
    assert players_df.columns[10:] == [
        "a`b",
        "a`b_",
        "fine",
        "flag",
        "jersey",
        "tiny",
        "surplus_fields",
    ]
    assert sorted((row.nfl_id, *row[10:]) for row in players_df.collect()) == [
        (12, None, None, "0.5", False, "00", 2.5, []),
        (
            9007199254740993,
            1,
            2,
            "0.10000000000000000001",
            True,
            "07",
            1e-25,
            ["more", "3"],
        ),
    ]


def test_only_whole_numbers_load_as_integers(spark, tmp_path, specs):
    expected = {
        "1e-25": None,
        "1.00000000000000000000001": None,
        "9.6": None,
        "1e30": None,
        "1.5e1": 15,
        "0e-30": 0,
    }
    files = {
        "a.csv": ("players", ["nflId,Height", *(f"{text},{text}" for text in expected)])
    }
    players_df = league.write_delivery(spark, tmp_path, files, specs).read("players")
    assert dict(players_df.select("height", "nfl_id").collect()) == expected


def test_inferred_and_declared_loads_overwrite_table_schema(spark, tmp_path, specs):
    lines = [
        "nflId,Weight,,WEIGHT,a`b.c,big",
        "9007199254740993,12.0,NA, true,x ,1e16",
        "2,3,,FALSE,NA,1",
    ]
    delivery = league.write_delivery(
        spark,
        tmp_path,
        {"p.csv": ("players", lines), "g.csv": ("games", ["gameId"])},
        specs,
    )
    database = Database.scratch(spark, "test")
    with pytest.raises(MissingTableError):
        loading.load_inferred(delivery, database)
    loading.create_tables(database, specs)
    assert sorted(loading.load_inferred(delivery, database).collect()) == [
        ("games", "gameId", "game_id", "double", 0, 0, None, None, None, None),
        ("players", "", "_", "double", 2, 2, None, None, None, None),
        ("players", "WEIGHT", "WEIGHT_", "boolean", 2, 0, 0, 1, None, None),
        ("players", "Weight", "weight", "double", 2, 0, 3, 12, None, None),
        ("players", "a`b.c", "a`b.c", "string", 2, 1, None, None, "x ", "x "),
        ("players", "big", "big", "string", 2, 0, None, None, "1", "1e16"),
        ("players", "nflId", "nfl_id", "bigint", 2, 0, 2, 2.0**53, None, None),
    ]
    assert len(database.table("players").columns) == 6
    assert (
        loading.load_all(delivery, database).players.schema == specs["players"].schema
    )


def test_replace_rejects_schema_change_for_externally_created_table(spark):
    database = Database.scratch(spark, "test")
    spark.range(3).write.saveAsTable(f"{database.name}.games")
    with pytest.raises(ValueError, match="created elsewhere"):
        database.replace("games", spark.range(1).selectExpr("id", "id AS week"))
    assert database.table("games").count() == 3


def test_typed_tracking_matches_raw_tracking_after_try_cast(spark):
    typed_df, raw_df = (
        query(spark, get_data_dir("sf0.01"))
        for query in (load_tracking, tracking_as_delivered)
    )
    assert "export.batch" in raw_df.columns
    # Jersey numbers are declared as strings but inferred as numeric.
    typed_df = typed_df.withColumn(
        "jersey_number", typed_df.jersey_number.cast("double")
    )
    assert_same_rows(
        raw_df.select(
            [raw_df[name].try_cast(dtype) for name, dtype in typed_df.dtypes]
        ),
        typed_df,
    )


def test_read_raises_when_listed_file_is_missing(spark, tmp_path, specs):
    delivery = league.write_delivery(
        spark, tmp_path, {"a.csv": ("games", ["gameId", "1"])}, specs
    )
    delivery.base = str(tmp_path / "elsewhere")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        delivery.read("games")


def test_reload_overwrites_all_existing_data(spark, tmp_path, specs):
    database = Database.scratch(spark, "test")
    first_files = {
        "g.csv": ("games", ["gameId", "1", "2"]),
        "p.csv": ("players", ["nflId", "5"]),
    }
    loading.load_all(
        league.write_delivery(spark, tmp_path / "first", first_files, specs), database
    )
    second_delivery = league.write_delivery(
        spark, tmp_path / "second", {"g.csv": ("games", ["gameId", "3", "NA"])}, specs
    )
    loaded_tables = loading.load_all(second_delivery, database)

    report = {
        name: counts
        for name, *counts in loading.build_load_report(
            second_delivery, loaded_tables
        ).collect()
    }
    assert report == dict.fromkeys(specs, [0, 0, 0]) | {"games": [1, 2, 2]}
    assert [
        row.game_id for row in loading.drop_null_keys(loaded_tables).games.collect()
    ] == [3]
    assert loading.build_null_key_report(loaded_tables).filter(
        "set_aside_rows > 0"
    ).collect() == [("games", 2, 1)]


def test_only_missing_tables_are_created(spark, specs):
    database = Database.scratch(spark, "test")
    database.save("games", spark.range(3))
    assert sorted(loading.create_tables(database, specs)) == [
        "play_by_play",
        "players",
        "plays",
        "tracking",
    ]
    assert loading.create_tables(database, specs) == []
    assert (database.table("games").columns, database.table("games").count()) == (
        ["id"],
        3,
    )
    columns = spark.catalog.listColumns(f"{database.name}.tracking")
    assert all(column.nullable for column in columns)
    assert [
        column.name for column in columns if column.description == "required"
    ] == specs["tracking"].required


def test_replace_missing_table_raises_without_writing(spark):
    database = Database.scratch(spark, "test")
    with pytest.raises(MissingTableError):
        database.replace("games", spark.range(1))
    assert database.folder.is_vacant()


def test_new_catalog_discovers_tables_from_previous_run(spark, tmp_path):
    saved_df = Database(spark, "earlier_run", str(tmp_path)).save(
        "numbers", spark.range(3)
    )
    new_database = Database(spark, "later_run", str(tmp_path))
    assert not new_database.create_table("numbers", saved_df.schema)
    assert new_database.table("numbers").count() == 3
    with pytest.raises(ValueError, match="already lies at"):
        Database(spark, "later_run", str(tmp_path / "elsewhere"))


@pytest.mark.parametrize("existing", ["games.parquet", "games.parquet/notes.txt"])
def test_unrelated_files_are_not_registered_or_overwritten(spark, existing):
    database = Database.scratch(spark, "test")
    path = Path(database.folder.path.removeprefix("file:")) / existing
    path.parent.mkdir(exist_ok=True)
    path.write_text("keep")
    with pytest.raises(FileExistsError):
        database.save("games", spark.range(1))
    assert path.read_text() == "keep"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
