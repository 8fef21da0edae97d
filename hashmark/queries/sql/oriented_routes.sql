-- uses: route_runners_wide, player_frames
WITH steps AS (
    SELECT game_id, play_id, nfl_id, frame_id, (frame_id - snap_frame) / 10 AS seconds,
        (x - snap_ball_x) * play_direction_multiplier AS x_rel, y,
        coalesce(sqrt((x - lag(x) OVER route) ** 2 + (y - lag(y) OVER route) ** 2), 0) AS step
    FROM route_runners_wide JOIN player_frames USING (game_id, play_id, nfl_id)
    WHERE frame_id BETWEEN snap_frame AND arrived_frame AND x IS NOT NULL AND y IS NOT NULL
    WINDOW route AS (PARTITION BY game_id, play_id, nfl_id ORDER BY frame_id)
)
SELECT * EXCLUDE (step), sum(step) OVER (PARTITION BY game_id, play_id, nfl_id ORDER BY frame_id) AS path_length
FROM steps
