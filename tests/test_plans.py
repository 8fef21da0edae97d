"""Tests for physical plan structure with automatic broadcast joins disabled."""

import re

import pytest

from hashmark import RawTables
from hashmark.cli import get_named_queries
from hashmark.jobs.loading import load_all
from hashmark.operators.tracking import kinematics
from hashmark.plans.audits import pass_attrition
from hashmark.plans.models import home_win_forecasts
from hashmark.plans.passes import passes_enhanced
from hashmark.sources.catalog import Database
from hashmark.sources.delivery import ArchivedDelivery
from tests import league
from tests.support import assert_same_rows, table

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def find_file_scans(plan, table_name):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}.parquet" in line
    ]


def get_operators_below_lag_window(plan):
    """Return the plan text from the trajectory lag window down to the tracking file scan."""
    return re.search(r"Window \[lag\(.*?FileScan", plan, re.DOTALL)[0]


@pytest.mark.parametrize(
    "name",
    [
        "passes_enhanced",
        "runs_enhanced",
        "pass_base",
        "expected_completion",
        "relative_speed",
    ],
)
def test_tracking_is_scanned_once_and_shuffled_once(spark, odd_folder, plan_of, name):
    plan = plan_of(QUERIES[name](spark, odd_folder))
    assert len(find_file_scans(plan, "tracking")) == 1
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(game_id#\w+, play_id#\w+, \d+\)",
                get_operators_below_lag_window(plan),
            )
        )
        == 1
    )
    above_shuffle, below_shuffle = get_operators_below_lag_window(plan).split(
        "Exchange"
    )
    assert above_shuffle.count("Sort") == 1 and "THEN display_name" in below_shuffle
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_model_features_skip_lag_window_and_play_by_play_scan(
    spark, odd_folder, plan_of
):
    plan = plan_of(QUERIES["holdout_split"](spark, odd_folder))
    (scan,) = find_file_scans(plan, "tracking")
    assert re.search(r"PushedFilters: .*In\(event", scan)
    assert "lag(" not in plan and "direction" not in scan
    assert not find_file_scans(plan, "play_by_play")
    assert plan.count("ArrowEvalPython") == 1


def test_duplicate_key_audit_shuffles_each_table_once(spark, odd_folder, plan_of):
    assert (
        plan_of(QUERIES["duplicate_key_audit"](spark, odd_folder)).count(
            "Exchange hashpartitioning"
        )
        == 4
    )


def test_bucketed_tracking_is_not_shuffled(spark, odd_folder, plan_of):
    delivery = ArchivedDelivery.in_folder(spark, odd_folder)
    database = Database.scratch(spark, "test")
    load_all(
        delivery,
        database,
        tracking_buckets=int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    tables = RawTables.in_database(spark, database.name)
    assert len(tables.tracking.inputFiles()) <= 8
    assert "Exchange" not in plan_of(kinematics(tables.tracking))
    assert "Exchange" not in get_operators_below_lag_window(
        plan_of(passes_enhanced(tables))
    )
    assert_same_rows(kinematics(tables.tracking), kinematics(delivery.read("tracking")))


@pytest.fixture
def split_joins(configure, plan_of):
    """Lower the AQE skew thresholds and return a function that runs a query and lists each skew join's first key."""
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 2000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 2000)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)

    def get_skew_join_keys(df):
        df.collect()
        return re.findall(r"Join\(skew=true\) \[(?:coalesce\()?(\w+)#", plan_of(df))

    return get_skew_join_keys


@pytest.mark.parametrize("dataset", [passes_enhanced, pass_attrition])
def test_plays_to_games_join_splits_skewed_partition(spark, split_joins, dataset):
    tables = league.create_raw_tables(
        spark,
        league.make_single_play_league()
        | {"plays": [league.make_play(n) for n in range(5000)]},
    )
    assert "game_id" in split_joins(dataset(tables))


def test_forecasts_to_results_join_splits_skewed_partition(spark, split_joins):
    play_by_play_df = table(
        spark,
        "play_by_play",
        [{"game_id": 1, "home_wp": n / 5000} for n in range(5000)],
    )
    assert "game_id" in split_joins(
        home_win_forecasts(
            play_by_play_df,
            table(spark, "games", league.make_single_play_league()["games"]),
        )
    )


def test_header_join_splits_skewed_partition_without_broadcast(
    spark, split_joins, monkeypatch, specs
):
    monkeypatch.setattr("hashmark.sources.delivery.MAX_BROADCAST_FILES", 0)
    csv_lines = [
        {"file_name": "big.csv", "line_no": n, "line": str(n) if n > 1 else "nflId"}
        for n in range(1, 5000)
    ]
    manifest_df = table(
        spark, "csv_manifest", [{"file_name": "big.csv", "table_name": "players"}]
    )
    delivery = ArchivedDelivery(
        table(spark, "csv_lines", csv_lines), manifest_df, specs
    )
    assert "file_id" in split_joins(delivery.read("players"))
