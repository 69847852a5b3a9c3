-- The cost and its logarithm: moments, quartiles and outlier counts.
WITH present AS (
    SELECT variable, value
    FROM trips_train UNPIVOT (value FOR variable IN (total_cost))
    WHERE isfinite(value)
),
with_log AS (
    FROM present
    UNION ALL
    SELECT 'log_cost', ln(1 + greatest(value, 0)) FROM present WHERE variable = 'total_cost'
),
summary AS (
    SELECT variable, count(*) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
        stddev_samp(value) AS std, stddev_pop(value) AS deviation,
        quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
        CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(value) END AS skew
    FROM with_log GROUP BY variable
),
outliers AS (
    SELECT variable,
        count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS iqr_outliers,
        count(*) FILTER (min_value < max_value AND abs(value - mean) > 3 * deviation) AS z_outliers
    FROM with_log JOIN summary USING (variable) GROUP BY variable
),
variables AS (
    SELECT unnest(['total_cost', 'log_cost']) AS variable
)
SELECT variable, coalesce(n, 0) AS n, min_value, max_value, mean, std, q1, median, q3, q3 - q1 AS iqr, skew,
    coalesce(iqr_outliers, 0) AS iqr_outliers, coalesce(z_outliers, 0) AS z_outliers
FROM variables LEFT JOIN summary USING (variable) LEFT JOIN outliers USING (variable)
