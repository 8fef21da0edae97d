-- uses: delivered_records
SELECT
    r['play_id']::BIGINT AS play_id, r['game_id']::BIGINT AS game_id, r['home_team'] AS home_team,
    r['away_team'] AS away_team, r['posteam'] AS posteam, r['defteam'] AS defteam,
    r['yardline_100']::BIGINT AS yardline_100, r['game_date']::DATE AS game_date,
    r['game_seconds_remaining']::BIGINT AS game_seconds_remaining, r['drive']::BIGINT AS drive,
    r['qtr']::BIGINT AS qtr, r['down']::BIGINT AS down, r['time'] AS time, r['yrdln'] AS yrdln,
    r['ydstogo']::BIGINT AS ydstogo, r['description'] AS description, r['play_type'] AS play_type,
    r['yards_gained']::BIGINT AS yards_gained, r['pass_length'] AS pass_length, r['air_yards']::BIGINT AS air_yards,
    r['yards_after_catch']::BIGINT AS yards_after_catch, r['timeout']::BIGINT AS timeout,
    r['score_differential']::BIGINT AS score_differential, r['td_prob']::DOUBLE AS td_prob, r['ep']::DOUBLE AS ep,
    r['epa']::DOUBLE AS epa, r['air_epa']::DOUBLE AS air_epa, r['yac_epa']::DOUBLE AS yac_epa,
    r['comp_air_epa']::DOUBLE AS comp_air_epa, r['comp_yac_epa']::DOUBLE AS comp_yac_epa,
    r['home_wp']::DOUBLE AS home_wp, r['wpa']::DOUBLE AS wpa, r['interception']::BIGINT AS interception,
    r['touchdown']::BIGINT AS touchdown, r['complete_pass']::BIGINT AS complete_pass,
    r['passer_player_id'] AS passer_player_id, r['passer_player_name'] AS passer_player_name,
    r['receiver_player_name'] AS receiver_player_name, r['lateral_sack_player_id'] AS lateral_sack_player_id,
    r['penalty_yards']::BIGINT AS penalty_yards, r['penalty_type'] AS penalty_type,
    r['defensive_extra_point_conv']::BIGINT AS defensive_extra_point_conv
FROM delivered_records
WHERE table_name = 'play_by_play'
