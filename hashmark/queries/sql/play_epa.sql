SELECT game_id, play_id, max(COLUMNS('^(comp_)?(air_|yac_)?epa$')) AS "play_\0"
FROM play_by_play
GROUP BY ALL
