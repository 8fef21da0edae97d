-- One row per play and kind of play that it qualifies as.
WITH derived AS (
    SELECT
        unnest([
            if(pass_result IN ('C', 'I', 'IN') AND down > 0, 'attempt', NULL),
            if(pass_result IS NOT NULL AND pass_length > 0, 'downfield', NULL),
            if(pass_result IS NULL AND number_of_pass_rushers IS NULL AND down > 0, 'run', NULL)
        ]) AS kind,
        game_id, play_id, quarter, game_clock,
        CASE WHEN regexp_full_match(trim(game_clock[1:2]), '[+-]?\d+')
            AND regexp_full_match(trim(game_clock[4:5]), '[+-]?\d+')
            THEN 60 * game_clock[1:2]::BIGINT + game_clock[4:5]::BIGINT END AS quarter_seconds,
        900 * (4 - quarter) + quarter_seconds AS game_seconds,
        down, yards_to_go, possession_team, yardline_side, yardline_number,
        if(yardline_side IS NULL, 50, if(yardline_side = possession_team, 100 - yardline_number, yardline_number))
            AS yardline_true,
        offense_formation, personnel_offense, defenders_in_the_box, number_of_pass_rushers, personnel_defense,
        home_score_before_play, visitor_score_before_play, pass_length, pass_result, yards_after_catch, play_result
    FROM plays
    WHERE is_penalty IS FALSE
)
SELECT kind, game_id, play_id, max(COLUMNS(* EXCLUDE (kind, game_id, play_id)))
FROM derived
WHERE kind IS NOT NULL
GROUP BY ALL
