-- Values beyond a quartile fence or three deviations.
WITH present AS (
    SELECT id, variable, value
    FROM trips_train UNPIVOT (value FOR variable IN (total_female, total_male, night_mainland, night_zanzibar, total_cost))
    WHERE isfinite(value)
),
summary AS (
    SELECT variable, avg(value) AS mean, stddev_pop(value) AS deviation,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM present GROUP BY variable HAVING min(value) < max(value)
)
SELECT id, variable AS column_name, value, (value - mean) / deviation AS z_score,
    value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1) AS by_iqr, abs(z_score) > 3 AS by_z
FROM present JOIN summary USING (variable)
WHERE by_iqr OR by_z
