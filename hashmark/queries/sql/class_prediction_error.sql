-- uses: home_win_forecasts
SELECT actual, predicted, count(score) AS row_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (actual, predicted)
LEFT JOIN home_win_forecasts ON label = actual AND decision = predicted
GROUP BY ALL
