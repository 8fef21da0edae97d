-- uses: load_games, load_players, load_plays, load_tracking, load_play_by_play
WITH games AS (FROM load_games WHERE game_id IS NOT NULL),
players AS (FROM load_players),
plays AS (FROM load_plays WHERE game_id IS NOT NULL AND play_id IS NOT NULL),
tracking AS (FROM load_tracking WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND frame_id IS NOT NULL),
play_by_play AS (FROM load_play_by_play WHERE game_id IS NOT NULL AND play_id IS NOT NULL)
SELECT * FROM (${expected_completion})
