-- uses: cohort_values
WITH pairs AS (
    SELECT cohort, x.feature AS feature_x, y.feature AS feature_y,
        if(y.value IS NULL, NULL, x.value) AS a, if(x.value IS NULL, NULL, y.value) AS b
    FROM cohort_values AS x JOIN cohort_values AS y USING (cohort, game_id, play_id)
    WHERE x.place < y.place
)
SELECT cohort, feature_x, feature_y, count(a) AS n,
    if(least(max(a) - min(a), max(b) - min(b)) >= 1e-9, corr(a, b), NULL) AS correlation
FROM pairs
GROUP BY ALL
