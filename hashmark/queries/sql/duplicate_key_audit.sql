WITH keys AS (
    SELECT 'tracking' AS table_name, count(*) AS copies, count(DISTINCT t) AS versions
    FROM tracking AS t GROUP BY game_id, play_id, nfl_id, frame_id
    UNION ALL SELECT 'plays', count(*), count(DISTINCT t) FROM plays AS t GROUP BY game_id, play_id
    UNION ALL SELECT 'players', count(*), count(DISTINCT t) FROM players AS t GROUP BY nfl_id
    UNION ALL SELECT 'play_by_play', count(*), count(DISTINCT t) FROM play_by_play AS t GROUP BY game_id, play_id
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, coalesce(sum(versions), 0)::BIGINT AS distinct_rows,
    count(copies) AS key_count, count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (versions > 1) AS conflicting_keys
FROM (VALUES ('tracking'), ('plays'), ('players'), ('play_by_play')) AS audited (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY ALL
