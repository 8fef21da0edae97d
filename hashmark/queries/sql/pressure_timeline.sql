-- uses: passes_enhanced_wide, player_frames
WITH pockets AS (
    SELECT game_id, play_id, min(snap_frame) AS snapped, max(pass_frame) AS thrown
    FROM passes_enhanced_wide
    GROUP BY ALL
),
defenders AS (
    FROM player_frames
    SEMI JOIN (FROM passes_enhanced_wide WHERE player_side = 'defense') USING (game_id, play_id, nfl_id)
),
distances AS (
    SELECT game_id, play_id, frame_id, (frame_id - snapped) / 10 AS seconds,
        round(100 * sqrt((x - ball_x) ** 2 + (y - ball_y) ** 2)) / 100 AS yards
    FROM ball_positions JOIN pockets USING (game_id, play_id) LEFT JOIN defenders USING (game_id, play_id, frame_id)
    WHERE frame_id BETWEEN snapped AND thrown
)
SELECT game_id, play_id, frame_id, seconds, count(yards) AS defender_count, min(yards) AS closest_distance,
    count(*) FILTER (yards < 1) AS rushers_1yd, count(*) FILTER (yards < 2) AS rushers_2yd,
    count(*) FILTER (yards < 3) AS rushers_3yd
FROM distances
GROUP BY ALL
