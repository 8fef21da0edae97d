-- uses: home_win_forecasts
WITH rates AS (
    SELECT class AS label,
        (SELECT coalesce(avg((f.label = class)::INTEGER), 0) FROM home_win_forecasts AS f WHERE decision = class) AS p,
        (SELECT coalesce(avg((decision = class)::INTEGER), 0) FROM home_win_forecasts AS f WHERE f.label = class) AS r,
        (SELECT count(*) FROM home_win_forecasts AS f WHERE f.label = class) AS support
    FROM (VALUES (0), (1)) AS classes (class)
)
SELECT label, p AS "precision", r AS recall, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1, support FROM rates
