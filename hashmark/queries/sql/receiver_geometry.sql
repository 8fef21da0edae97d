-- uses: receiver_hulls
WITH spread AS (
    SELECT game_id, play_id,
        max(COLUMNS('^(down|yards_to_go|yardline_true)$')),
        min(snap_x) AS snap_x_min, max(snap_x) AS snap_x_max, min(snap_y) AS snap_y_min, max(snap_y) AS snap_y_max,
        min(pass_x) AS pass_x_min, max(pass_x) AS pass_x_max, min(pass_y) AS pass_y_min, max(pass_y) AS pass_y_max,
        min(arrived_x) AS arrived_x_min, max(arrived_x) AS arrived_x_max,
        min(arrived_y) AS arrived_y_min, max(arrived_y) AS arrived_y_max,
        max(COLUMNS('^(snap|pass)_frame$')), max(COLUMNS('^(snap|pass)_speed$')),
        max(pass_complete_flag) AS pass_complete_flag, max(COLUMNS('^play_(comp_.*)?epa$')),
        max(COLUMNS('^(snap|pass|arrived)_[xy]$')) - min(COLUMNS('^(snap|pass|arrived)_[xy]$')) AS "\0_diff",
        (max(pass_frame) - max(snap_frame)) / 10 AS pass_time
    FROM route_runners_wide
    GROUP BY game_id, play_id
)
SELECT * FROM spread JOIN receiver_hulls USING (game_id, play_id)
