-- uses: located_players
WITH pairs AS (
    SELECT game_id, play_id, frame_id, a.nfl_id, a.team, b.nfl_id AS opponent,
        round(100 * sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2)) / 100 AS yards
    FROM located_players AS a JOIN located_players AS b USING (game_id, play_id, frame_id)
    WHERE a.team <> b.team
)
SELECT game_id, play_id, frame_id, nfl_id, team, min((yards, opponent))[2] AS opponent_nfl_id,
    min(yards) AS separation, count(*) FILTER (yards < 3) AS opponents_3yd
FROM pairs
GROUP BY ALL
