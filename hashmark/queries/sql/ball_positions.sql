SELECT game_id, play_id, frame_id, min(COLUMNS(['x', 'y'])) AS "ball_\0"
FROM tracking
WHERE display_name = 'football'
GROUP BY ALL
