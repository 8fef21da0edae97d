-- uses: delivered_records
SELECT
    r['time']::TIMESTAMP AS time, r['x']::DOUBLE AS x, r['y']::DOUBLE AS y, r['speed']::DOUBLE AS speed,
    r['distance']::DOUBLE AS distance, r['direction']::DOUBLE AS direction, r['event'] AS event,
    r['nfl_id']::BIGINT AS nfl_id, r['display_name'] AS display_name, r['jersey_number'] AS jersey_number,
    r['team'] AS team, r['frame_id']::BIGINT AS frame_id, r['game_id']::BIGINT AS game_id,
    r['play_id']::BIGINT AS play_id
FROM delivered_records
WHERE table_name = 'tracking'
