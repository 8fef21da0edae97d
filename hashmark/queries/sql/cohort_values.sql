-- uses: geometry_values
-- One row per cohort, play and study feature; the value and its bin may be null.
WITH members AS (
    SELECT 'three_plus' AS cohort, game_id, play_id FROM receiver_geometry WHERE receiver_count > 2
    UNION ALL
    SELECT 'timed_' || receiver_count, game_id, play_id FROM receiver_geometry WHERE pass_time > 1 AND pass_time < 4
),
slots AS (
    SELECT *, unnest(range(6)) AS place, unnest(
        ['pass_time', 'snap_coord_area', 'pass_coord_area', 'play_epa', 'play_comp_air_epa', 'play_comp_yac_epa']
    ) AS feature
    FROM members
)
SELECT * FROM slots LEFT JOIN geometry_values USING (game_id, play_id, feature)
