-- uses: delivered_records
SELECT
    r['game_id']::BIGINT AS game_id, r['season'] AS season, r['week']::BIGINT AS week, r['game_date'] AS game_date,
    r['game_time_eastern'] AS game_time_eastern, r['home_score']::BIGINT AS home_score,
    r['visitor_score']::BIGINT AS visitor_score, r['home_team_abbr'] AS home_team_abbr,
    r['visitor_team_abbr'] AS visitor_team_abbr, r['home_display_name'] AS home_display_name,
    r['visitor_display_name'] AS visitor_display_name, r['stadium'] AS stadium, r['location'] AS location,
    r['stadium_type'] AS stadium_type, r['turf'] AS turf, r['game_length'] AS game_length,
    r['game_weather'] AS game_weather, r['temperature']::DOUBLE AS temperature, r['humidity']::DOUBLE AS humidity,
    r['wind_speed']::DOUBLE AS wind_speed, r['wind_direction'] AS wind_direction
FROM delivered_records
WHERE table_name = 'games'
