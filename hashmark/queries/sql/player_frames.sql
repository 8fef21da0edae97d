SELECT game_id, play_id, frame_id, nfl_id, min(COLUMNS(['x', 'y', 'speed', 'distance', 'team'])), count(*) AS readings
FROM tracking
WHERE nfl_id IS NOT NULL AND display_name <> 'football'
GROUP BY ALL
