-- uses: pass_snapshots_wide
SELECT gameplay_id, game_id, play_id, possession_team, yardline_true, personnel_offense, pass_result, season,
    home_team_abbr, position, height_inches, nfl_id, jersey_number, display_name, team, snap_frame, snap_x, snap_y,
    snap_direction, pass_time, pass_frame, pass_x, pass_y, pass_speed, pass_direction, pass_velocity_x,
    pass_velocity_y, pass_accel_x, pass_accel_y, arrived_time, arrived_frame, arrived_x, arrived_y, arrived_speed,
    arrived_direction, arrived_velocity_x, arrived_accel_x, snap_ball_x, snap_ball_y, pass_ball_x, pass_ball_y,
    arrived_ball_x, arrived_ball_y, play_epa
FROM pass_snapshots_wide
