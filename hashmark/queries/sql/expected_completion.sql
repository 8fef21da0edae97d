-- uses: pressure_coverage
WITH passers AS (
    SELECT game_id, play_id, max(COLUMNS('^(nfl_id|pass_speed|pass_direction)$')) AS "qb_\0",
        max(display_name) AS qb_name
    FROM passes_enhanced_wide
    WHERE position = 'QB'
    GROUP BY ALL
),
targets AS (
    SELECT game_id, play_id, max(nfl_id) AS receiver_nfl_id, max(display_name) AS receiver_name
    FROM passes_enhanced_wide
    WHERE targeted_receiver_flag = 1
    GROUP BY ALL
),
throws AS (
    SELECT game_id, play_id, max(COLUMNS(* EXCLUDE (game_id, play_id)))
    FROM passes_enhanced_wide
    WHERE personnel_offense_type = 'conventional' AND play_epa IS NOT NULL
    GROUP BY ALL
)
SELECT gameplay_id, qb_nfl_id, qb_name, receiver_nfl_id, receiver_name, pass_complete_flag, COLUMNS('^play_.*epa$'),
    time_to_pass, qb_pass_speed, qb_pass_direction, throw_direction, throw_distance, arrived_endline_distance,
    arrived_sideline_distance, floor(COLUMNS('^arrived_ball_([xy])$')) AS "arrived_\1", yardline_true,
    COLUMNS('^closest_|yd$'),
    qb_pass_speed * cos(qb_pass_direction - throw_direction) AS qb_pass_velo_par,
    qb_pass_speed * sin(qb_pass_direction - throw_direction) AS qb_pass_velo_orth
FROM throws NATURAL JOIN passers NATURAL JOIN pressure_coverage NATURAL LEFT JOIN targets
