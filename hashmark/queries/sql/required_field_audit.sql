WITH filled AS (
    SELECT 'games' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM games
    UNION ALL BY NAME SELECT 'players' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM players
    UNION ALL BY NAME SELECT 'plays' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM plays
    UNION ALL BY NAME SELECT 'tracking' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM tracking
    UNION ALL BY NAME SELECT 'play_by_play' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM play_by_play
)
SELECT table_name, column_name, row_count, row_count - value_count AS null_count, null_count = 0 AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE value_count)
JOIN field_specs USING (table_name, column_name)
WHERE is_required
