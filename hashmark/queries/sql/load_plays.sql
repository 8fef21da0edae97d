-- uses: delivered_records
SELECT
    r['game_id']::BIGINT AS game_id, r['play_id']::BIGINT AS play_id, r['quarter']::BIGINT AS quarter,
    r['game_clock'] AS game_clock, r['down']::BIGINT AS down, r['yards_to_go']::DOUBLE AS yards_to_go,
    r['possession_team'] AS possession_team, r['yardline_side'] AS yardline_side,
    r['yardline_number']::DOUBLE AS yardline_number, r['offense_formation'] AS offense_formation,
    r['personnel_offense'] AS personnel_offense, r['defenders_in_the_box']::BIGINT AS defenders_in_the_box,
    r['number_of_pass_rushers']::BIGINT AS number_of_pass_rushers, r['personnel_defense'] AS personnel_defense,
    r['home_score_before_play']::BIGINT AS home_score_before_play,
    r['visitor_score_before_play']::BIGINT AS visitor_score_before_play,
    r['home_score_after_play']::BIGINT AS home_score_after_play,
    r['visitor_score_after_play']::BIGINT AS visitor_score_after_play, r['is_penalty']::BOOLEAN AS is_penalty,
    r['is_st_play']::BOOLEAN AS is_st_play, r['special_teams_play_type'] AS special_teams_play_type,
    r['kick_return_yardage']::DOUBLE AS kick_return_yardage, r['pass_length']::DOUBLE AS pass_length,
    r['pass_result'] AS pass_result, r['yards_after_catch']::DOUBLE AS yards_after_catch,
    r['play_result']::BIGINT AS play_result, r['play_description'] AS play_description
FROM delivered_records
WHERE table_name = 'plays'
