-- uses: pass_base
SELECT * FROM pass_base ORDER BY game_id, play_id, nfl_id LIMIT 5
