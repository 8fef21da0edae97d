-- uses: receiver_geometry
-- One row per play and known measure, with its bin on that measure's grid of twenty.
SELECT game_id, play_id, feature, value,
    min(value) OVER (PARTITION BY feature) AS low,
    max(value) OVER (PARTITION BY feature) AS high,
    if(high - low < 1e-9, 0, least(19, floor(20 * (value - low) / (high - low) + 1e-9)))::INTEGER AS bin
FROM (UNPIVOT receiver_geometry ON COLUMNS(* EXCLUDE (game_id, play_id))::DOUBLE INTO NAME feature VALUE value)
