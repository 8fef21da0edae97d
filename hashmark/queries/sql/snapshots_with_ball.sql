-- uses: event_snapshots, ball_positions
SELECT *
FROM event_snapshots
JOIN (SELECT * RENAME (frame_id AS frame) FROM ball_positions) USING (game_id, play_id, frame)
