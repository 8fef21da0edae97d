-- uses: snap_lineups
WITH at_throw AS (
    SELECT game_id, play_id, nfl_id, COLUMNS('^(time|frame|speed|direction|(.*_)?[xy])$') AS "pass_\0"
    FROM snapshots_with_ball
    WHERE phase = 'pass'
),
at_arrival AS (
    SELECT if(phase = 'arrived', 'attempt', 'downfield') AS kind, game_id, play_id, nfl_id,
        COLUMNS('^(time|frame|speed|direction|(.*_)?[xy])$') AS "arrived_\0"
    FROM snapshots_with_ball
    WHERE phase IN ('arrived', 'reached')
)
SELECT * FROM snap_lineups NATURAL JOIN at_throw NATURAL JOIN at_arrival
