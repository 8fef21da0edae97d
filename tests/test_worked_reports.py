"""Tests for reports against hand-computed results for two pass plays and one run play."""

import pytest

from hashmark.cli import get_named_queries
from tests import league

QUERIES = get_named_queries()

# Query name -> (filter condition, expected rows).
EXPECTED = {
    "run_ball_carriers": ("true", [(1, 3, 1, 6, 2, 1, 1, 1, 9, None)]),
    "trajectory_gaps": (
        "nfl_id = 5 AND play_id > 1",
        [(1, 2, 5, 10, 45, 31, 23, 0), (1, 3, 5, 10, 45, 31, 23, 2)],
    ),
    "play_cohorts": (
        "true",
        [
            (1, 1, 3, 2.5, False, False, True, True, True, True),
            (1, 2, 3, 2.5, False, False, True, True, True, False),
        ],
    ),
    "feature_pair_grid": (
        "cohort = 'timed_3' AND feature_x = 'pass_coord_area'",
        [
            ("timed_3", "pass_coord_area", "play_epa", 0, 19, 1),
            ("timed_3", "pass_coord_area", "play_epa", 19, 0, 1),
        ],
    ),
    "binned_scatter": (
        "feature_y = 'pass_x_diff'",
        [
            ("snap_y_diff", "pass_x_diff", 0, 0, 1, 2.5),
            ("snap_y_diff", "pass_x_diff", 0, 19, 1, 2.5),
        ],
    ),
    "passer_pressure_splits": (
        "true",
        [(1, False, 1, 0, 0, -1, 2.5, 13), (1, True, 1, 1, 1, 0.5, 2.5, 13)],
    ),
    "receiver_target_ranking": (
        "true",
        [("2023", 2, "Player 2", 2, 1, 0.5, 7, -0.5, 1)],
    ),
    "defender_coverage_summary": ("true", [(6, 2, 2, 1, -0.5, 4, 0)]),
    "landing_cell_completion": ("true", [(47, 30, 2, 1, 0.5, -0.25, 3)]),
    "arrival_prediction_error": (
        "accel_factor = 1 AND position_group IN ('QB', 'SKILL')",
        [("QB", 1, 2, 2, 2, 2), ("SKILL", 1, 6, 2.7077, 3.1091, 4.1231)],
    ),
    "pass_dataset_comparison": ("play_id = 1", [(1, 1, 7, 7, 7, 1, 1, True, 1, 0.9)]),
    "duplicate_key_audit": (
        "table_name IN ('plays', 'tracking')",
        [("plays", 3, 3, 3, 0, 0), ("tracking", 122, 121, 120, 2, 1)],
    ),
    "required_field_audit": (
        "table_name = 'tracking' AND column_name IN ('nfl_id', 'x')",
        [("tracking", "nfl_id", 122, 15, False), ("tracking", "x", 122, 0, True)],
    ),
    "csv_header_drift": (
        "file_name IN ('games_again.csv', 'week 2/games [b]+50%.csv')",
        [
            ("games_again.csv", "games", 18, 0, False, 3, 2),
            ("week 2/games [b]+50%.csv", "games", 0, 1, True, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, specs):
    """Write a dataset with two pass plays and one run play.

    The second pass is incomplete, with the rusher farther away and one receiver deeper.
    The run play has two tracking rows with duplicate keys.
    """
    rows_by_table = league.make_single_play_league()
    no_pressure_rows = league.update_rows(
        league.make_tracking_rows(2), {"nfl_id": 7, "frame_id": 35}, x=41.0
    )
    run_rows = league.make_tracking_rows(3, tags=league.RUN_TAGS)
    rows_by_table["tracking"] += (
        league.update_rows(no_pressure_rows, {"nfl_id": 3, "frame_id": 35}, x=52.0)
        + run_rows
    )
    rows_by_table["tracking"] += league.filter_rows(run_rows, nfl_id=5, frame_id=34)
    rows_by_table["tracking"] += league.update_rows(
        league.filter_rows(run_rows, nfl_id=5, frame_id=44), {}, x=1.0
    )
    rows_by_table["plays"] += [
        league.make_play(2, pass_result="I", down=2),
        league.make_play(3, pass_result=None, pass_length=None),
    ]
    rows_by_table["play_by_play"].append({"game_id": 1, "play_id": 2, "epa": -1.0})
    return league.write_league_dataset(
        tmp_path_factory.mktemp("worked"), rows_by_table, specs
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    condition, expected = EXPECTED[name]
    actual = sorted(
        map(tuple, QUERIES[name](spark, folder).filter(condition).collect())
    )
    assert actual == [pytest.approx(row, abs=1e-4) for row in expected]


def test_run_play_matches_expected_values(spark, folder):
    (play,) = QUERIES["run_plays"](spark, folder).collect()
    assert (play.play_id, play.game_seconds, play.yardline_true) == (3, 2250, 70)
    QUERIES["runs_enhanced"](spark, folder)
    rows = {row.nfl_id: row.asDict() for row in spark.table("runs_enhanced").collect()}
    expected = {
        "event_id": "1-3",
        "position": "WR",
        "height_inches": 74,
        "snap_x": 39,
        "snap_ball_x": 40,
    }
    expected |= {
        "handoff_frame": 35,
        "handoff_velocity_x": 5,
        "handoff_accel_x": 2,
        "handoff_ball_x": 35,
    }
    expected |= {
        "tackled_frame": 45,
        "tackled_y": 31,
        "tackled_ball_y": 30,
        "play_epa": None,
    }
    assert len(rows) == 7 and {
        name: rows[2][name] for name in expected
    } == pytest.approx(expected)
