-- uses: passes_enhanced_wide
SELECT game_id, play_id, receiver, defender
FROM (SELECT game_id, play_id, p AS receiver FROM passes_enhanced_wide AS p WHERE targeted_receiver_flag = 1)
JOIN (SELECT game_id, play_id, p AS defender FROM passes_enhanced_wide AS p WHERE targeted_defender_flag = 1)
    USING (game_id, play_id)
