-- uses: roc_entries
WITH areas AS (
    SELECT curve, avg((sign(p.threshold - n.threshold) + 1) / 2) AS area
    FROM (VALUES ('class_0'), ('class_1'), ('micro')) AS curves (curve)
    LEFT JOIN (FROM roc_entries WHERE positive) AS p USING (curve)
    LEFT JOIN (FROM roc_entries WHERE NOT positive) AS n USING (curve)
    GROUP BY curve
)
FROM areas
UNION ALL
SELECT 'macro', avg(area) FROM areas WHERE curve <> 'micro'
