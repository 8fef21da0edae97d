-- uses: flagged_pairs
-- Each player's sixteen measures are one list: eight at the throw, then the same eight at arrival.
WITH measured AS (
    SELECT *, list_transform([receiver, defender], lambda p: list_transform(
        [
            p.pass_x_rel, p.pass_y, p.pass_speed, p.pass_direction_rel,
            p.pass_velocity_x_rel, p.pass_velocity_y, p.pass_accel_x_rel, p.pass_accel_y,
            p.arrived_x_rel, p.arrived_y, p.arrived_speed, p.arrived_direction_rel,
            p.arrived_velocity_x_rel, p.arrived_velocity_y, p.arrived_accel_x_rel, p.arrived_accel_y
        ],
        lambda measure: round(1000 * measure) / 1000
    )) AS sides,
    sides[1] AS r,
    sides[2] AS d,
    list_transform(list_zip(r, d), lambda pair: round(1000 * (pair[1] - pair[2])) / 1000) AS gap,
    list_transform(
        [receiver.jersey_number, defender.jersey_number],
        lambda text: if(regexp_full_match(trim(text), '[+-]?\d+(\.0*)?'), try_cast(text AS BIGINT), NULL)
    ) AS jerseys
    FROM flagged_pairs
)
SELECT game_id, play_id,
    receiver.nfl_id AS rec_nfl_id, receiver.display_name AS rec_display_name, jerseys[1] AS rec_jersey_number,
    r[3] AS rec_pass_speed, r[4] AS rec_pass_direction_rel, r[9] AS rec_arrived_x_rel, r[10] AS rec_arrived_y,
    r[11] AS rec_arrived_speed, r[12] AS rec_arrived_direction_rel,
    receiver.time_to_pass, receiver.pass_complete_flag, receiver.play_epa, receiver.play_air_epa,
    receiver.play_yac_epa, receiver.play_comp_air_epa, receiver.play_comp_yac_epa,
    defender.nfl_id AS def_nfl_id, defender.display_name AS def_display_name, jerseys[2] AS def_jersey_number,
    d[3] AS def_pass_speed, d[4] AS def_pass_direction_rel, d[9] AS def_arrived_x_rel, d[10] AS def_arrived_y,
    d[11] AS def_arrived_speed, d[12] AS def_arrived_direction_rel,
    gap[1] AS diff_pass_x_rel, gap[2] AS diff_pass_y, gap[3] AS diff_pass_speed, abs(gap[4]) AS diff_pass_direction_rel,
    gap[5] AS diff_pass_velocity_x_rel, gap[6] AS diff_pass_velocity_y, gap[7] AS diff_pass_accel_x_rel,
    gap[8] AS diff_pass_accel_y, gap[9] AS diff_arrived_x_rel, gap[10] AS diff_arrived_y, gap[11] AS diff_arrived_speed,
    abs(gap[12]) AS diff_arrived_direction_rel, gap[13] AS diff_arrived_velocity_x_rel,
    gap[14] AS diff_arrived_velocity_y, gap[15] AS diff_arrived_accel_x_rel, gap[16] AS diff_arrived_accel_y
FROM measured
