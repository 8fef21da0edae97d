-- uses: side_minimums
SELECT * EXCLUDE (kind, m) RENAME (play_key AS event_id),
    m AS play_direction_multiplier,
    m * (snap_x - snap_ball_x) AS snap_x_rel,
    m * (pass_x - pass_ball_x) AS pass_x_rel,
    m * (arrived_x - arrived_ball_x) AS arrived_x_rel,
    if(m = 1, 120 - arrived_ball_x, arrived_ball_x) AS arrived_endline_distance
FROM (SELECT *, if(snap_ball_x > pass_ball_x, 1, -1) AS m FROM measured_passes NATURAL JOIN side_minimums)
WHERE kind = 'downfield'
