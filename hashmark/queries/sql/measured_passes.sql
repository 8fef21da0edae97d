-- uses: pass_lineups
SELECT
    pass_lineups.*,
    CASE WHEN team NOT IN ('home', 'away') OR team || possession_team || home_team_abbr IS NULL THEN 'other'
        WHEN team = if(possession_team = home_team_abbr, 'home', 'away') THEN 'offense'
        ELSE 'defense' END AS player_side,
    position_group,
    if(regexp_matches(personnel_offense, 'OL|DL|LB|DB'), 'non-conventional', 'conventional') AS personnel_offense_type,
    (pass_result = 'C')::INTEGER AS pass_complete_flag,
    (pass_frame - snap_frame) / 10 AS time_to_pass,
    (arrived_frame - snap_frame) / 10 AS time_to_arrival,
    flight.t AS pass_air_time,
    predicted.x AS arrived_pred_x,
    predicted.y AS arrived_pred_y,
    yards[1] AS snap_ball_distance,
    yards[2] AS pass_ball_distance,
    yards[3] AS arrived_ball_distance,
    yards[4] AS arrived_pred_ball_distance,
    yards[5] AS throw_distance,
    round(100 * degrees(atan2(flight.dy, flight.dx))) / 100 - 90 AS throw_direction_raw,
    throw_direction_raw + if(throw_direction_raw < 0, 360, 0) AS throw_direction,
    least(arrived_ball_y, 53.3 - arrived_ball_y) AS arrived_sideline_distance
FROM pass_lineups
JOIN (SELECT nfl_id, position_group FROM player_dim) USING (nfl_id),
LATERAL (
    SELECT (arrived_frame - pass_frame) / 10 AS t,
        arrived_ball_x - pass_ball_x AS dx, arrived_ball_y - pass_ball_y AS dy
) AS flight,
LATERAL (
    SELECT round(pass_x + pass_velocity_x * t + pass_accel_x * t * t) AS x,
        round(pass_y + pass_velocity_y * t + pass_accel_y * t * t) AS y
) AS predicted,
LATERAL (
    SELECT list_transform(
        [
            [snap_x - snap_ball_x, snap_y - snap_ball_y],
            [pass_x - pass_ball_x, pass_y - pass_ball_y],
            [arrived_x - arrived_ball_x, arrived_y - arrived_ball_y],
            [predicted.x - arrived_ball_x, predicted.y - arrived_ball_y],
            [flight.dx, flight.dy]
        ],
        lambda gap: round(100 * sqrt(gap[1] * gap[1] + gap[2] * gap[2])) / 100
    ) AS yards
)
