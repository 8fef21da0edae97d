-- uses: home_win_forecasts
SELECT unnest(['class_1', 'micro']) AS curve, round(score, 9) AS threshold, label = 1 AS positive
FROM home_win_forecasts
UNION ALL
SELECT unnest(['class_0', 'micro']), round(1 - score, 9), label = 0
FROM home_win_forecasts
