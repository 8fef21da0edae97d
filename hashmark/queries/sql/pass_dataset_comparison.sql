-- uses: passes_enhanced, pass_base
SELECT game_id, play_id, count(e.nfl_id) AS enhanced_players, count(b.nfl_id) AS base_players,
    count(e.nfl_id = b.nfl_id) AS shared_players,
    max(e.play_direction_multiplier) AS enhanced_direction, max(b.play_direction_multiplier) AS base_direction,
    enhanced_direction = base_direction AS same_direction,
    max(e.pass_air_time) AS enhanced_air_time, max(b.pass_air_time) AS base_air_time
FROM passes_enhanced AS e FULL JOIN pass_base AS b USING (game_id, play_id, nfl_id)
GROUP BY game_id, play_id
