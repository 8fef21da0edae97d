-- uses: merged_plays, snapshots_with_ball, player_dim, play_epa
SELECT * EXCLUDE (position_group), game_id || '-' || play_id AS play_key
FROM merged_plays
JOIN games USING (game_id)
JOIN (
    SELECT game_id, play_id, nfl_id, jersey_number, display_name, team,
        COLUMNS('^(time|frame|speed|direction|(.*_)?[xy])$') AS "snap_\0"
    FROM snapshots_with_ball
    WHERE phase = 'snap'
) USING (game_id, play_id)
JOIN player_dim USING (nfl_id)
LEFT JOIN play_epa USING (game_id, play_id)
