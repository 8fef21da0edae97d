-- uses: snap_lineups
WITH at_handoff AS (
    SELECT game_id, play_id, nfl_id, COLUMNS('^(time|frame|speed|direction|(.*_)?[xy])$') AS "handoff_\0"
    FROM snapshots_with_ball
    WHERE phase = 'handoff'
),
at_tackle AS (
    SELECT game_id, play_id, nfl_id, COLUMNS('^(time|frame|speed|direction|(.*_)?[xy])$') AS "tackled_\0"
    FROM snapshots_with_ball
    WHERE phase = 'tackled'
)
SELECT * EXCLUDE (kind, pass_length, pass_result, yards_after_catch) RENAME (play_key AS event_id)
FROM snap_lineups NATURAL JOIN at_handoff NATURAL JOIN at_tackle
WHERE kind = 'run'
