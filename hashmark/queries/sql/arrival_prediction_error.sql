-- uses: passes_enhanced_wide
WITH misses AS (
    SELECT position_group, k AS accel_factor, pass_air_time AS t,
        sqrt(
            (pass_x + pass_velocity_x * t + k * pass_accel_x * t * t - arrived_x) ** 2
            + (pass_y + pass_velocity_y * t + k * pass_accel_y * t * t - arrived_y) ** 2
        ) AS miss
    FROM (SELECT *, unnest([0, 0.5, 1])::DOUBLE AS k FROM passes_enhanced_wide)
)
SELECT position_group, accel_factor, count(*) AS player_rows, avg(miss) AS mean_error,
    sqrt(avg(miss * miss)) AS rms_error, max(miss) AS max_error
FROM misses
WHERE miss IS NOT NULL
GROUP BY ALL
