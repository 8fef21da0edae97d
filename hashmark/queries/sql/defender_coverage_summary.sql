-- uses: relative_speed
SELECT def_nfl_id, count(*) AS matchups, count(*) FILTER (is_first) AS play_count,
    count(*) FILTER (is_first AND pass_complete_flag = 1) AS completions_allowed,
    sum(play_epa) FILTER (is_first) AS epa_allowed,
    avg(sqrt(diff_arrived_x_rel ** 2 + diff_arrived_y ** 2)) AS mean_separation,
    avg(diff_arrived_speed) AS mean_speed_gap
FROM (SELECT *, row_number() OVER (PARTITION BY game_id, play_id, def_nfl_id) = 1 AS is_first FROM relative_speed)
GROUP BY ALL
