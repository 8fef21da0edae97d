-- uses: player_frames
SELECT * FROM player_frames WHERE x IS NOT NULL AND y IS NOT NULL AND team IN ('home', 'away')
