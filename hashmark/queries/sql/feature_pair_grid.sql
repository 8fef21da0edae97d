-- uses: cohort_values
SELECT cohort, x.feature AS feature_x, y.feature AS feature_y, x.bin AS bin_x, y.bin AS bin_y, count(*) AS play_count
FROM cohort_values AS x JOIN cohort_values AS y USING (cohort, game_id, play_id)
WHERE x.place < y.place AND x.bin IS NOT NULL AND y.bin IS NOT NULL
GROUP BY ALL
