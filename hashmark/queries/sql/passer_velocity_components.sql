-- uses: expected_completion
SELECT gameplay_id, qb_nfl_id, qb_pass_speed, qb_pass_direction, throw_direction,
    qb_pass_speed * cos(radians(qb_pass_direction - throw_direction)) AS along_throw,
    qb_pass_speed * sin(radians(qb_pass_direction - throw_direction)) AS across_throw
FROM expected_completion
