-- uses: kinematics
SELECT kinematics.*, phase, frame_id AS frame
FROM kinematics
JOIN (
    VALUES ('ball_snap', 'snap'), ('pass_forward', 'pass'), ('pass_arrived', 'reached'),
        ('pass_outcome_caught', 'arrived'), ('pass_outcome_incomplete', 'arrived'),
        ('pass_outcome_touchdown', 'arrived'), ('pass_outcome_interception', 'arrived'),
        ('handoff', 'handoff'), ('tackle', 'tackled')
) AS tags (event, phase) USING (event)
WHERE nfl_id IS NOT NULL
