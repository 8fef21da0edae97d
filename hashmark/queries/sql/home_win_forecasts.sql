SELECT (home_score > visitor_score)::INTEGER AS label, home_wp AS score, (home_wp > 0.5)::INTEGER AS decision
FROM play_by_play JOIN games USING (game_id)
WHERE home_wp IS NOT NULL AND home_score IS NOT NULL AND visitor_score IS NOT NULL
