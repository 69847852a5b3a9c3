-- The statistics of each numeric feature.
WITH present AS (
    SELECT total_cost, variable, value
    FROM trips_train UNPIVOT (value FOR variable IN (total_female, total_male, night_mainland, night_zanzibar))
    WHERE isfinite(value)
),
summary AS (
    SELECT variable, count(*) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
        stddev_samp(value) AS std, stddev_pop(value) AS deviation,
        quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
        CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(value) END AS skew
    FROM present GROUP BY variable
),
outliers AS (
    SELECT variable,
        count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS iqr_outliers,
        count(*) FILTER (min_value < max_value AND abs(value - mean) > 3 * deviation) AS z_outliers
    FROM present JOIN summary USING (variable) GROUP BY variable
),
others AS (
    SELECT variable, count(DISTINCT value) AS n_unique,
        corr(value, CASE WHEN isfinite(total_cost) THEN total_cost END) AS correlation
    FROM present GROUP BY variable
),
variables AS (
    SELECT unnest(['total_female', 'total_male', 'night_mainland', 'night_zanzibar']) AS variable
)
SELECT variable AS feature, coalesce(n, 0) AS n, mean, median, std, min_value, max_value, skew,
    100 * coalesce(iqr_outliers, 0) / (SELECT nullif(count(*), 0) FROM trips_train) AS iqr_outlier_pct,
    100 * coalesce(z_outliers, 0) / (SELECT nullif(count(*), 0) FROM trips_train) AS z_outlier_pct,
    CASE WHEN isfinite(correlation) THEN correlation END AS corr_target, coalesce(n_unique, 0) AS n_unique
FROM variables
LEFT JOIN summary USING (variable) LEFT JOIN outliers USING (variable) LEFT JOIN others USING (variable)
