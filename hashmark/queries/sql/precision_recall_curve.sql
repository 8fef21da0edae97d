-- uses: home_win_forecasts
WITH points AS (
    SELECT DISTINCT dense_rank() OVER downwards AS point, score AS threshold, avg(label) OVER downwards AS "precision",
        sum(label) OVER downwards / nullif(sum(label) OVER (), 0) AS recall
    FROM home_win_forecasts
    WINDOW downwards AS (ORDER BY score DESC)
)
SELECT * EXCLUDE (rise), sum("precision" * rise) OVER () AS average_precision
FROM (SELECT *, recall - lag(recall, 1, 0) OVER (ORDER BY point) AS rise FROM points)
