-- uses: passes_enhanced_wide
WITH totals AS (
    SELECT season, nfl_id, max(display_name) AS display_name, count(*) AS targets,
        count(*) FILTER (pass_complete_flag = 1) AS catches, catches / targets AS catch_rate,
        avg(arrived_ball_x_rel) AS mean_depth, round(coalesce(sum(play_epa), 0), 6) AS total_epa
    FROM passes_enhanced_wide
    WHERE targeted_receiver_flag = 1
    GROUP BY season, nfl_id
)
SELECT *, rank() OVER (PARTITION BY season ORDER BY total_epa DESC) AS epa_rank FROM totals
