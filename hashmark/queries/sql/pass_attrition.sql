-- uses: expected_completion
WITH thrown AS (
    SELECT DISTINCT game_id, play_id, (game_id, play_id) AS play FROM plays WHERE pass_result IN ('C', 'I', 'IN')
),
phases AS (
    SELECT (game_id, play_id) AS play, nfl_id, count(*) AS tagged, count(snapshots_with_ball.frame) AS with_ball
    FROM event_snapshots LEFT JOIN snapshots_with_ball USING (game_id, play_id, nfl_id, phase)
    WHERE phase IN ('snap', 'pass', 'arrived')
    GROUP BY ALL
),
enhanced AS (
    SELECT game_id, play_id, personnel_offense_type, play_epa, count(*) AS n FROM passes_enhanced_wide GROUP BY ALL
)
SELECT game_id, play_id,
    CASE WHEN play NOT IN (SELECT (game_id, play_id) FROM merged_plays WHERE kind = 'attempt') THEN 'filtered'
        WHEN game_id NOT IN (SELECT game_id FROM games) THEN 'no_game'
        WHEN play NOT IN (SELECT DISTINCT (game_id, play_id) FROM tracking) THEN 'no_tracking'
        WHEN play NOT IN (SELECT play FROM phases WHERE tagged = 3) THEN 'missing_phase'
        WHEN play NOT IN (SELECT play FROM phases WHERE with_ball = 3) THEN 'no_ball'
        WHEN play NOT IN (SELECT (game_id, play_id) FROM pass_lineups WHERE kind = 'attempt') THEN 'unknown_players'
        WHEN n IS NULL THEN 'no_quarterback'
        WHEN personnel_offense_type = 'non-conventional' THEN 'non_conventional'
        WHEN play_epa IS NULL THEN 'no_epa'
        ELSE 'kept' END AS outcome,
    coalesce(n, 0) AS player_rows
FROM thrown LEFT JOIN enhanced USING (game_id, play_id)
