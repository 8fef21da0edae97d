"""Tests against hand-computed values for one play, to catch bugs shared by the Spark and SQL implementations."""

import pytest

from hashmark.operators.dimensions import filter_downfield_passes
from hashmark.operators.snapshots import build_event_snapshots
from hashmark.operators.tracking import kinematics
from hashmark.plans.audits import pass_attrition
from hashmark.plans.matchups import relative_speed
from hashmark.plans.passes import pass_base, passes_enhanced
from hashmark.plans.receivers import receiver_geometry, route_runners
from hashmark.queries.passing import corrected_expected_completion
from hashmark.sources.folders import materialize
from tests import league
from tests.support import table


def assert_values(row, **expected):
    assert {name: row[name] for name in expected} == pytest.approx(expected, abs=1e-4)


@pytest.fixture(scope="module")
def tables(spark):
    return league.create_raw_tables(spark, league.make_single_play_league())


@pytest.fixture(scope="module")
def enhanced(tables):
    return materialize(passes_enhanced(tables), "test")


def test_kinematics(tables):
    rows = {
        (row.nfl_id, row.frame_id): row for row in kinematics(tables.tracking).collect()
    }
    assert len(rows) == 35
    assert_values(rows[2, 10], accel_x=0, lag_velocity_x=None)
    assert_values(rows[2, 35], velocity_x=5, velocity_y=0, accel_x=2)
    assert_values(rows[2, 44], accel_x=-50)


def test_game_clock_and_field_position(tables):
    assert_values(
        filter_downfield_passes(tables.plays).first(),
        quarter_seconds=450,
        game_seconds=2250,
        yardline_true=70,
    )


def test_passes_enhanced(enhanced):
    rows = {row.nfl_id: row for row in enhanced.collect()}
    assert [nfl_id for nfl_id, row in rows.items() if row.targeted_receiver_flag] == [2]
    assert [nfl_id for nfl_id, row in rows.items() if row.targeted_defender_flag] == [6]
    assert_values(
        rows[2],
        play_direction_multiplier=1,
        time_to_pass=2.5,
        time_to_arrival=3.5,
        pass_air_time=1,
    )
    assert_values(rows[2], throw_distance=13, throw_direction=292.62)
    assert_values(rows[2], arrived_endline_distance=73, arrived_sideline_distance=23.3)
    assert_values(
        rows[2],
        arrived_pred_x=51,
        arrived_pred_y=30,
        arrived_pred_ball_distance=4,
        pass_x_rel=4,
    )


def test_relative_speed(enhanced):
    (row,) = relative_speed(enhanced).collect()
    assert len(row) == 63
    assert_values(
        row,
        rec_jersey_number=2,
        diff_pass_x_rel=-7,
        diff_pass_y=3,
        diff_pass_speed=5,
        diff_arrived_y=4,
    )


def test_pass_base_and_geometry(tables):
    base_df = materialize(pass_base(tables), "test")
    assert_values(
        base_df.filter("nfl_id = 2").first(),
        pass_air_time=0.9,
        arrived_pred_x=50,
        pass_x_rel=9,
    )
    (row,) = receiver_geometry(route_runners(base_df)).collect()
    assert len(row) == 56
    assert_values(
        row,
        receiver_count=3,
        snap_coord_area=25,
        pass_coord_area=20,
        arrived_coord_area=38,
    )
    assert_values(
        row, snap_y_diff=25, pass_x_diff=4, center_x_diff=7, center_y_diff=1.6667
    )
    assert_values(row.pass_coord_center, x=45.3333, y=20)


def test_optional_corrections(spark):
    rows_by_table = league.make_single_play_league()
    outcome_rows = league.filter_rows(rows_by_table["tracking"], frame_id=45)
    rows_by_table["tracking"] += league.update_rows(
        outcome_rows, {}, frame_id=60, x=46.0, event="pass_outcome_touchdown"
    )
    rows_by_table["tracking"] = league.update_rows(
        rows_by_table["tracking"], {"nfl_id": 1, "frame_id": 10}, direction=180.0
    )
    tables = league.create_raw_tables(spark, rows_by_table)
    baseline, corrected = (
        {row.nfl_id: row for row in passes_enhanced(tables, **options).collect()}
        for options in ({}, {"coherent": True, "accel_factor": 0.5, "wrap": True})
    )
    assert_values(
        baseline[2],
        arrived_frame=45,
        arrived_x=46,
        arrived_ball_x=47,
        arrived_pred_x=51,
    )
    assert_values(
        corrected[2],
        arrived_frame=45,
        arrived_x=47,
        arrived_ball_x=47,
        arrived_pred_x=50,
    )
    assert (baseline[1].snap_direction_rel, corrected[1].snap_direction_rel) == (
        None,
        0,
    )


def test_corrected_qb_features_come_from_single_quarterback(spark, tmp_path, specs):
    rows_by_table = league.make_single_play_league()
    rows_by_table["players"].append({"nfl_id": 8, "position_abbr": "QB"})
    passer_rows = league.filter_rows(rows_by_table["tracking"], nfl_id=1)
    rows_by_table["tracking"] += league.update_rows(
        passer_rows, {}, nfl_id=8, display_name="A", speed=1.0
    )
    (row,) = corrected_expected_completion(
        spark, league.write_league_dataset(tmp_path, rows_by_table, specs)
    ).collect()
    assert_values(
        row,
        qb_nfl_id=8,
        qb_name="A",
        qb_pass_speed=1,
        qb_pass_velo_par=12 / 13,
        qb_pass_velo_orth=-5 / 13,
    )


def test_coherent_snapshot_uses_first_duplicate_row(spark):
    tracking_df = table(spark, "tracking", league.make_tracking_rows() * 3)
    snapshot = (
        build_event_snapshots(tracking_df, coherent=True)
        .filter("nfl_id = 2 AND phase = 'pass'")
        .first()
    )
    assert_values(snapshot, tagged_rows=3, accel_x=2)


def test_edge_case_league_covers_every_attrition_outcome(spark):
    outcomes = {
        row.outcome
        for row in pass_attrition(
            league.create_raw_tables(spark, league.make_edge_case_league())
        ).collect()
    }
    early_outcomes = {
        "filtered",
        "no_game",
        "no_tracking",
        "missing_phase",
        "no_ball",
        "unknown_players",
        "no_quarterback",
    }
    assert outcomes == early_outcomes | {"non_conventional", "no_epa", "kept"}
