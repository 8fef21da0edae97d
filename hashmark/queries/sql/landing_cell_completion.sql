-- uses: expected_completion
SELECT arrived_x, arrived_y, count(*) AS attempts, count(*) FILTER (pass_complete_flag = 1) AS completions,
    completions / attempts AS completion_rate, avg(play_epa) AS mean_epa,
    avg(closest_pass_defender_distance) AS mean_defender_distance
FROM expected_completion
WHERE arrived_x IS NOT NULL AND arrived_y IS NOT NULL
GROUP BY arrived_x, arrived_y
