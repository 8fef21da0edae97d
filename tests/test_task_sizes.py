"""Tests that the partition count scales with the tracking row count, so task size stays bounded."""

import re

import pytest

from hashmark.operators.skew import TASK_ROW_LIMIT
from hashmark.operators.tracking import kinematics
from hashmark.plans.movement import player_workload
from tests.support import assert_same_rows, table


@pytest.mark.parametrize("job", [player_workload, kinematics])
def test_partition_count_scales_with_tracking_rows(spark, configure, capsys, job):
    rows = [
        {
            "game_id": 1,
            "play_id": n // 4,
            "frame_id": n % 3,
            "nfl_id": 1,
            "display_name": "P",
        }
        for n in range(200)
    ]
    tracking_df = table(spark, "tracking", rows)
    expected = job(tracking_df).toArrow()
    configure(TASK_ROW_LIMIT.setting, 10)
    (actual_df := job(tracking_df)).explain()
    assert re.findall(
        r"hashpartitioning\(game_id#\w+, play_id#\w+, (\d+)\)", capsys.readouterr().out
    ) == ["20"]
    assert_same_rows(actual_df, expected)
