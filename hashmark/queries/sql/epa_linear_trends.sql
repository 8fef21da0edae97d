-- uses: geometry_values, play_cohorts
WITH pairs AS (
    SELECT x.feature AS predictor, y.feature AS response, x.value AS a, y.value AS b
    FROM play_cohorts
    JOIN geometry_values AS x USING (game_id, play_id)
    JOIN geometry_values AS y USING (game_id, play_id)
    WHERE x.feature = 'pass_time' OR narrow
)
SELECT predictor, response, count(a) AS n,
    if(max(a) - min(a) >= 1e-9, covar_pop(a, b) / var_pop(a), NULL) AS slope,
    avg(b) - slope * avg(a) AS intercept,
    if(slope IS NOT NULL AND max(b) - min(b) >= 1e-9, corr(a, b) ** 2, NULL) AS r_squared
FROM (
    VALUES ('pass_time', 'play_epa'), ('pass_time', 'play_comp_air_epa'), ('pass_time', 'play_comp_yac_epa'),
        ('pass_coord_area', 'play_comp_air_epa')
) AS trends (predictor, response)
LEFT JOIN pairs USING (predictor, response)
GROUP BY predictor, response
