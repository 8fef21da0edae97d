-- uses: geometry_values
SELECT x.feature AS feature_x, y.feature AS feature_y, x.bin AS bin_x, y.bin AS bin_y, count(*) AS play_count,
    avg(pass_time) AS mean_pass_time
FROM receiver_geometry
JOIN geometry_values AS x USING (game_id, play_id)
JOIN geometry_values AS y USING (game_id, play_id)
WHERE (x.feature, y.feature) IN (
    ('snap_y_diff', 'pass_coord_area'), ('snap_coord_area', 'pass_coord_area'), ('snap_y_diff', 'pass_x_diff')
)
GROUP BY ALL
