-- uses: delivered_records
SELECT
    r['nfl_id']::BIGINT AS nfl_id, r['first_name'] AS first_name, r['last_name'] AS last_name,
    r['position_abbr'] AS position_abbr, r['entry_year']::BIGINT AS entry_year,
    r['draft_round']::DOUBLE AS draft_round, r['draft_number']::DOUBLE AS draft_number, r['height'] AS height,
    r['weight']::BIGINT AS weight, r['college'] AS college
FROM delivered_records
WHERE table_name = 'players'
