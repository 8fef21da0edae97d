-- uses: side_minimums
WITH attempts AS (
    SELECT * EXCLUDE (kind) RENAME (play_key AS gameplay_id),
        if(position = 'QB', 2 * (snap_direction > 180)::INTEGER - 1, NULL) AS qb_direction_multiplier
    FROM measured_passes NATURAL JOIN side_minimums
    WHERE kind = 'attempt'
),
attacks AS (
    SELECT gameplay_id, max(qb_direction_multiplier) AS m FROM attempts GROUP BY ALL HAVING m IS NOT NULL
)
SELECT
    attempts.*,
    m AS play_direction_multiplier,
    m * (COLUMNS('^(snap|pass|arrived|pass_ball|arrived_ball)_x$') - snap_ball_x) AS "\0_rel",
    m * COLUMNS('^.*_(velocity|accel)_x$') AS "\0_rel",
    COLUMNS('^(snap|pass|arrived)_direction$')
        + if(m = 1, 0, 180.0 * nullif(sign(180 - COLUMNS('^(snap|pass|arrived)_direction$')), 0)) AS "\0_rel",
    if(m = 1, 120 - arrived_ball_x, arrived_ball_x) AS arrived_endline_distance,
    if(player_side = 'offense' AND arrived_ball_distance = min_arrived_ball_distance, 1, 0) AS targeted_receiver_flag,
    if(player_side = 'defense' AND arrived_ball_distance = min_arrived_ball_distance, 1, 0) AS targeted_defender_flag
FROM attempts JOIN attacks USING (gameplay_id)
