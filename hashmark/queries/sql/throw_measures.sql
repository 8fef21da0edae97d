-- uses: measured_passes
SELECT game_id, play_id, nfl_id, time_to_pass, time_to_arrival, pass_air_time, snap_ball_distance, pass_ball_distance,
    arrived_ball_distance, throw_distance, throw_direction_raw, throw_direction, arrived_pred_x, arrived_pred_y,
    arrived_pred_ball_distance, arrived_sideline_distance
FROM measured_passes
WHERE kind = 'attempt'
