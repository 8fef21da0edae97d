-- uses: expected_completion
SELECT qb_nfl_id, pass_rushers_2yd > 0 AS pressured, count(*) AS attempts,
    count(*) FILTER (pass_complete_flag = 1) AS completions, completions / attempts AS completion_rate,
    avg(play_epa) AS mean_epa, avg(time_to_pass) AS mean_time_to_pass, avg(throw_distance) AS mean_throw_distance
FROM expected_completion
GROUP BY qb_nfl_id, pressured
