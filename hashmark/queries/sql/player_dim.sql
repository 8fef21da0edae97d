WITH merged AS (
    SELECT nfl_id, max(COLUMNS(* EXCLUDE (nfl_id)))
    FROM (
        SELECT nfl_id, position_abbr AS position, height,
            CASE WHEN regexp_full_match(height[1], '\d') AND regexp_full_match(trim(height[3:4]), '[+-]?\d+')
                THEN 12 * height[1]::BIGINT + height[3:4]::BIGINT END AS height_inches,
            weight
        FROM players
    )
    GROUP BY ALL
)
SELECT merged.*, coalesce(name, 'OTHER') AS position_group
FROM merged
LEFT JOIN (
    VALUES ('QB', ['QB']), ('SKILL', ['RB', 'WR', 'FB', 'TE']), ('OL', ['T', 'G', 'C']), ('DL', ['DT', 'DE', 'NT']),
        ('LB', ['LB', 'MLB', 'OLB', 'ILB']), ('DB', ['DB', 'CB', 'SS', 'FS']), ('ST', ['K', 'P', 'LS'])
) AS position_groups (name, codes) ON list_contains(codes, position)
