-- uses: player_frames
SELECT game_id, nfl_id, count(DISTINCT play_id) AS play_count, count(*) AS frame_count, count(*) / 10 AS seconds,
    sum(distance) AS total_distance, avg(speed) AS mean_speed, max(speed) AS top_speed
FROM player_frames
GROUP BY ALL
