-- uses: passes_enhanced_wide, runs_enhanced_wide
SELECT view_name, game_id, count(*) AS player_rows, count(DISTINCT play_id) AS play_count,
    count(DISTINCT nfl_id) AS player_count
FROM (
    SELECT 'passes_enhanced' AS view_name, game_id, play_id, nfl_id FROM passes_enhanced_wide
    UNION ALL
    SELECT 'runs_enhanced', game_id, play_id, nfl_id FROM runs_enhanced_wide
)
GROUP BY ALL
