-- uses: pass_base_wide
SELECT *,
    coalesce(least(snap_x, pass_x) < snap_ball_x AND snap_ball_x < greatest(snap_x, pass_x), false) AS crossed_line,
    coalesce(abs(pass_y - snap_y) > 5, false) AS swung
FROM pass_base_wide
WHERE (player_side, position_group, personnel_offense_type) = ('offense', 'SKILL', 'conventional')
    AND (crossed_line OR swung)
