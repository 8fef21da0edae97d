-- uses: pass_base_wide
SELECT event_id, game_id, play_id, down, yards_to_go, yardline_true, nfl_id, snap_frame, snap_x, snap_y, snap_speed,
    pass_frame, pass_x, pass_y, pass_speed, arrived_frame, arrived_x, arrived_y, snap_ball_x, pass_ball_x,
    arrived_ball_x, arrived_ball_y, play_epa, play_comp_air_epa, play_comp_yac_epa, player_side, position_group,
    personnel_offense_type, pass_complete_flag, pass_air_time, pass_ball_distance, arrived_ball_distance,
    throw_distance, throw_direction, arrived_pred_ball_distance, arrived_sideline_distance, play_direction_multiplier,
    snap_x_rel, pass_x_rel, arrived_x_rel, arrived_endline_distance, min_pass_ball_distance,
    min_arrived_ball_distance, min_arrived_pred_ball_distance
FROM pass_base_wide
