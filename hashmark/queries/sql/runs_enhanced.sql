-- uses: runs_enhanced_wide
SELECT event_id, game_id, play_id, game_seconds, down, yards_to_go, possession_team, yardline_true, play_result,
    season, home_team_abbr, position, height_inches, nfl_id, jersey_number, display_name, team, snap_time, snap_frame,
    snap_x, snap_y, snap_speed, handoff_time, handoff_frame, handoff_x, handoff_y, handoff_speed, handoff_direction,
    handoff_velocity_x, handoff_velocity_y, handoff_accel_x, handoff_accel_y, tackled_time, tackled_frame, tackled_x,
    tackled_y, tackled_speed, COLUMNS('_ball_[xy]$'), play_epa
FROM runs_enhanced_wide
