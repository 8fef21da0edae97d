-- uses: route_runners_wide
SELECT game_id, play_id, nfl_id, crossed_line, swung, COLUMNS('^(snap|pass|arrived)_[xy]$') FROM route_runners_wide
