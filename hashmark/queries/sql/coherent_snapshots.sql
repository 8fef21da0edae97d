-- uses: tagged_readings
SELECT game_id, play_id, nfl_id, phase, jersey_number, display_name, team, time, frame, x, y, speed, direction,
    velocity_x, velocity_y, accel_x, accel_y,
    count(*) OVER (PARTITION BY game_id, play_id, nfl_id, phase) AS tagged_rows
FROM tagged_readings
QUALIFY 1 = row_number() OVER (
    PARTITION BY game_id, play_id, nfl_id, phase
    ORDER BY frame, time, x NULLS FIRST, y NULLS FIRST, speed NULLS FIRST, direction NULLS FIRST, event,
        team NULLS FIRST, display_name, jersey_number NULLS FIRST, abs(accel_x) + abs(accel_y) DESC
)
