-- uses: runs_enhanced_wide
WITH measured AS (
    SELECT *,
        if(team IN ('home', 'away'), (team = 'home') = (possession_team = home_team_abbr), NULL) AS attacks,
        round(100 * sqrt((handoff_x - handoff_ball_x) ** 2 + (handoff_y - handoff_ball_y) ** 2)) / 100 AS at_handoff,
        round(100 * sqrt((tackled_x - tackled_ball_x) ** 2 + (tackled_y - tackled_ball_y) ** 2)) / 100 AS at_tackle
    FROM runs_enhanced_wide
),
carriers AS (
    SELECT DISTINCT ON (game_id, play_id) game_id, play_id, nfl_id AS carrier_nfl_id, handoff_speed AS carrier_speed,
        (tackled_frame - handoff_frame) / 10 AS time_to_tackle
    FROM measured
    WHERE attacks AND at_handoff IS NOT NULL
    ORDER BY at_handoff, nfl_id
)
SELECT game_id, play_id, carrier_nfl_id,
    first(nfl_id ORDER BY at_tackle, nfl_id) FILTER (NOT attacks AND at_tackle IS NOT NULL) AS tackler_nfl_id,
    carrier_speed, time_to_tackle,
    min(at_handoff) FILTER (NOT attacks) AS closest_defender_distance,
    count(*) FILTER (NOT attacks AND at_handoff < 3) AS defenders_3yd,
    play_result, play_epa
FROM measured LEFT JOIN carriers USING (game_id, play_id)
GROUP BY ALL
