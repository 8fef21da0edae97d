-- uses: flagged_pairs
WITH apart AS (
    SELECT game_id, play_id, receiver.nfl_id AS rec_nfl_id, defender.nfl_id AS def_nfl_id,
        abs(receiver.pass_direction - defender.pass_direction) % 360 AS pass_heading_gap,
        abs(receiver.arrived_direction - defender.arrived_direction) % 360 AS arrived_heading_gap
    FROM flagged_pairs
)
SELECT COLUMNS('_id$'), round(1000 * (180 - abs(180 - COLUMNS('_gap$')))) / 1000 FROM apart
