-- uses: located_players
-- By brute force on whole ten-thousandths of a yard: a hull edge has every other point to its left or between its ends.
WITH teams AS (
    SELECT game_id, play_id, frame_id, team, count(*) AS player_count, max(x) - min(x) AS x_diff,
        max(y) - min(y) AS y_diff, (min(x) + max(x)) / 2 AS middle_x, (min(y) + max(y)) / 2 AS middle_y,
        row_number() OVER (ORDER BY game_id, play_id, frame_id, team) AS shape
    FROM located_players
    GROUP BY game_id, play_id, frame_id, team
),
points AS (
    SELECT DISTINCT shape, (x * 1e4)::BIGINT AS x, (y * 1e4)::BIGINT AS y FROM located_players NATURAL JOIN teams
),
edges AS (
    SELECT shape, a.x + b.x AS sum_x, a.y + b.y AS sum_y, (a.x * b.y - b.x * a.y)::HUGEINT AS swept
    FROM points AS a JOIN points AS b USING (shape) JOIN points AS c USING (shape)
    GROUP BY shape, a.x, a.y, b.x, b.y
    HAVING 0 <= min(coalesce(
        nullif((b.x - a.x) * (c.y - a.y) - (b.y - a.y) * (c.x - a.x), 0),
        (c.x - a.x) * (b.x - c.x) + (c.y - a.y) * (b.y - c.y)
    ))
),
hulls AS (
    SELECT shape, sum(swept) / 2e8 AS area, sum(sum_x * swept) / sum(swept) / 3e4 AS centroid_x,
        sum(sum_y * swept) / sum(swept) / 3e4 AS centroid_y
    FROM edges
    GROUP BY shape
    HAVING area >= 1e-9
)
SELECT game_id, play_id, frame_id, team, player_count, x_diff, y_diff, coalesce(area, 0) AS hull_area,
    coalesce(centroid_x, middle_x) AS center_x, coalesce(centroid_y, middle_y) AS center_y
FROM teams LEFT JOIN hulls USING (shape)
