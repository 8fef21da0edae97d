-- uses: route_runners
SELECT game_id, play_id, count(*)::INTEGER AS receiver_count,
    list(COLUMNS('^.*_[xy]$') ORDER BY nfl_id) AS "\0_list",
    list({x: snap_x, y: snap_y} ORDER BY nfl_id) AS snap_coords,
    list({x: pass_x, y: pass_y} ORDER BY nfl_id) AS pass_coords,
    list({x: arrived_x, y: arrived_y} ORDER BY nfl_id) AS arrived_coords
FROM route_runners
GROUP BY ALL
