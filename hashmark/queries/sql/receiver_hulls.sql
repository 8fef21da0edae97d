-- uses: receiver_coordinates
-- By brute force on whole millionths of a yard: a hull edge has every other point to its left or between its ends.
WITH listed AS (
    SELECT game_id, play_id, phase, unnest(points, recursive := true)
    FROM (UNPIVOT receiver_coordinates ON COLUMNS('_coords$') INTO NAME phase VALUE points)
),
points AS (
    SELECT DISTINCT {game_id: game_id, play_id: play_id, phase: phase} AS shape,
        (x * 1e6)::HUGEINT AS x, (y * 1e6)::HUGEINT AS y
    FROM listed
    WHERE x IS NOT NULL AND y IS NOT NULL
),
edges AS (
    SELECT shape, a.x + b.x AS sum_x, a.y + b.y AS sum_y, a.x * b.y - b.x * a.y AS swept
    FROM points AS a JOIN points AS b USING (shape) JOIN points AS c USING (shape)
    GROUP BY shape, a.x, a.y, b.x, b.y
    HAVING min((
        (b.x - a.x) * (c.y - a.y) - (b.y - a.y) * (c.x - a.x), (c.x - a.x) * (b.x - c.x) + (c.y - a.y) * (b.y - c.y)
    )) >= (0, 0)
),
hulls AS (
    SELECT unnest(shape), area, coalesce(centroid_x, middle_x) AS x, coalesce(centroid_y, middle_y) AS y
    FROM (
        SELECT shape, (min(x) + max(x)) / 2e6 AS middle_x, (min(y) + max(y)) / 2e6 AS middle_y FROM points GROUP BY ALL
    )
    LEFT JOIN (
        SELECT shape, sum(swept) / 2e12 AS area, sum(sum_x * swept) / sum(swept) / 3e6 AS centroid_x,
            sum(sum_y * swept) / sum(swept) / 3e6 AS centroid_y
        FROM edges
        GROUP BY shape
        HAVING area >= 1e-9
    ) USING (shape)
)
SELECT game_id, play_id, receiver_count,
    coalesce(s.area, 0) AS snap_coord_area, coalesce(p.area, 0) AS pass_coord_area,
    coalesce(a.area, 0) AS arrived_coord_area,
    s.x AS snap_coord_center_x, s.y AS snap_coord_center_y, p.x AS pass_coord_center_x, p.y AS pass_coord_center_y,
    a.x AS arrived_coord_center_x, a.y AS arrived_coord_center_y,
    abs(p.x - s.x) AS center_x_diff, abs(p.y - s.y) AS center_y_diff
FROM receiver_coordinates
LEFT JOIN (FROM hulls WHERE phase = 'snap_coords') AS s USING (game_id, play_id)
LEFT JOIN (FROM hulls WHERE phase = 'pass_coords') AS p USING (game_id, play_id)
LEFT JOIN (FROM hulls WHERE phase = 'arrived_coords') AS a USING (game_id, play_id)
