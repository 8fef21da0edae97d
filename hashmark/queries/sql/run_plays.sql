-- uses: merged_plays
SELECT * EXCLUDE (kind, pass_length, pass_result, yards_after_catch) FROM merged_plays WHERE kind = 'run'
