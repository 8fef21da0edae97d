-- uses: passes_enhanced_wide
SELECT game_id, play_id, nfl_id, qb_direction_multiplier, play_direction_multiplier, snap_x_rel, pass_x_rel,
    arrived_x_rel, COLUMNS('_velocity_x_rel$'), COLUMNS('_accel_x_rel$'), pass_ball_x_rel, arrived_ball_x_rel,
    COLUMNS('_direction_rel$'), arrived_endline_distance
FROM passes_enhanced_wide
