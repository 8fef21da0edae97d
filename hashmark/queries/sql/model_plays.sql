-- uses: receiver_geometry
SELECT *
FROM (
    SELECT game_id, play_id, pass_complete_flag, yardline_true, snap_y_diff, pass_x_diff, pass_coord_area, pass_time
    FROM receiver_geometry
)
WHERE COLUMNS(*) IS NOT NULL
