-- uses: roc_entries
WITH counted AS (
    SELECT DISTINCT curve, dense_rank() OVER downwards AS point, threshold,
        count(*) FILTER (positive) OVER downwards AS tp, count(*) FILTER (NOT positive) OVER downwards AS fp
    FROM roc_entries
    WINDOW downwards AS (PARTITION BY curve ORDER BY threshold DESC)
)
SELECT *, tp / nullif(max(tp) OVER whole, 0) AS tpr, fp / nullif(max(fp) OVER whole, 0) AS fpr
FROM counted
WINDOW whole AS (PARTITION BY curve)
