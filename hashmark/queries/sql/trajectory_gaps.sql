-- uses: player_frames
SELECT game_id, play_id, nfl_id, min(frame_id) AS first_frame, max(frame_id) AS last_frame,
    sum(skipped)::BIGINT AS missing_frames, max(skipped) AS longest_gap, sum(readings - 1)::BIGINT AS surplus_rows
FROM (
    SELECT *, coalesce(frame_id - lag(frame_id) OVER trajectory - 1, 0) AS skipped
    FROM player_frames
    WINDOW trajectory AS (PARTITION BY game_id, play_id, nfl_id ORDER BY frame_id)
)
GROUP BY ALL
HAVING missing_frames + surplus_rows > 0
