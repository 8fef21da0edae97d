-- uses: measured_passes
SELECT kind, game_id, play_id, player_side, min(COLUMNS('^(pass|arrived|arrived_pred)_ball_distance$')) AS "min_\0"
FROM measured_passes
GROUP BY ALL
