-- uses: merged_plays
SELECT * EXCLUDE (kind) FROM merged_plays WHERE kind = 'attempt'
