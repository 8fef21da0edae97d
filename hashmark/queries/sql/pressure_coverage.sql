-- uses: passes_enhanced_wide
WITH defenders AS (
    SELECT game_id, play_id,
        if(player_side = 'defense', COLUMNS('^(pass|arrived|arrived_pred)_ball_distance$'), NULL) AS "at_\1"
    FROM passes_enhanced_wide
)
SELECT game_id, play_id,
    min(at_pass) AS closest_pass_rusher_distance,
    min(at_arrived) AS closest_pass_defender_distance,
    min(at_arrived_pred) AS closest_pred_pass_defender_distance,
    count(*) FILTER (at_pass < 1) AS pass_rushers_1yd,
    count(*) FILTER (at_pass < 2) AS pass_rushers_2yd,
    count(*) FILTER (at_pass < 3) AS pass_rushers_3yd,
    count(*) FILTER (at_arrived < 2) AS pass_defenders_2yd,
    count(*) FILTER (at_arrived < 4) AS pass_defenders_4yd,
    count(*) FILTER (at_arrived < 5) AS pass_defenders_5yd
FROM defenders
GROUP BY ALL
