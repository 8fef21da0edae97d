-- uses: pass_lineups
SELECT * EXCLUDE (kind) RENAME (play_key AS gameplay_id) FROM pass_lineups WHERE kind = 'attempt'
