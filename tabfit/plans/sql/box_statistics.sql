-- Quartiles, whiskers and outlier counts of the numerics and the cost.
WITH present AS (
    SELECT variable, value
    FROM trips_train UNPIVOT (value FOR variable IN (total_female, total_male, night_mainland, night_zanzibar, total_cost))
    WHERE isfinite(value)
),
quartiles AS (
    SELECT variable, quantile_cont(value, 0.25) AS q1, median(value) AS median,
        quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM present GROUP BY variable
),
variables AS (
    SELECT unnest(['total_female', 'total_male', 'night_mainland', 'night_zanzibar', 'total_cost']) AS variable
)
SELECT variable AS column_name, count(value) AS n, q1, median, q3,
    least(min(value) FILTER (value >= low), q1) AS whisker_low,
    greatest(max(value) FILTER (value <= high), q3) AS whisker_high,
    count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above
FROM variables LEFT JOIN quartiles USING (variable) LEFT JOIN present USING (variable)
GROUP BY variable, q1, median, q3
