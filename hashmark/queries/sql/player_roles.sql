-- uses: measured_passes
SELECT game_id, play_id, nfl_id, player_side, position_group, personnel_offense_type, pass_complete_flag
FROM measured_passes
WHERE kind = 'attempt'
