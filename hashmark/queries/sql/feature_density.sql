-- uses: cohort_values
WITH curves AS (
    SELECT cohort, feature, count(value) AS n, stddev_samp(value) * pow(n, -0.2) AS h,
        min(value) - 3 * h AS first_value, max(value) + 3 * h AS last_value
    FROM cohort_values
    GROUP BY cohort, feature
    HAVING max(value) - min(value) >= 1e-9
),
grid AS (
    SELECT *, first_value + point * (last_value - first_value) / 99 AS spot
    FROM (SELECT *, unnest(range(100))::INTEGER AS point FROM curves)
)
SELECT cohort, feature, point, spot AS value,
    avg(exp(-0.5 * ((spot - cohort_values.value) / h) ** 2) / (h * sqrt(2 * pi()))) AS density, h AS bandwidth, n
FROM grid JOIN cohort_values USING (cohort, feature)
GROUP BY cohort, feature, point, spot, h, n
