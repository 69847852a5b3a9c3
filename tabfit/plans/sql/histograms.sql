-- Equal-width bins of the numerics, the cost and its logarithm.
WITH present AS (
    SELECT variable, value
    FROM trips_train UNPIVOT (value FOR variable IN (total_female, total_male, night_mainland, night_zanzibar, total_cost))
    WHERE isfinite(value)
),
with_log AS (
    FROM present
    UNION ALL
    SELECT 'log_cost', ln(1 + greatest(value, 0)) FROM present WHERE variable = 'total_cost'
),
ranges AS (
    SELECT variable, CASE WHEN variable IN ('total_cost', 'log_cost') THEN 60 ELSE 50 END AS bins,
        CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS margin,
        min(value) - margin AS low, max(value) + margin AS high
    FROM with_log GROUP BY variable
),
counts AS (
    SELECT variable, least(floor(bins * (value - low) / (high - low)), bins - 1) AS bin, count(*) AS n
    FROM with_log JOIN ranges USING (variable) GROUP BY variable, bin
)
SELECT variable, bin::INT AS bin, low + bin * (high - low) / bins AS left_edge,
    low + (bin + 1) * (high - low) / bins AS right_edge, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges) LEFT JOIN counts USING (variable, bin)
