-- Each numeric's fill, profile and scale.
WITH train_values AS (
    SELECT feature, CASE WHEN isfinite(written) THEN written END AS value
    FROM trips_train
    UNPIVOT INCLUDE NULLS (written FOR feature IN (total_female, total_male, night_mainland, night_zanzibar))
),
medians AS (
    SELECT feature, coalesce(median(value), 0) AS median FROM train_values GROUP BY feature
),
scales AS (
    SELECT feature, median, avg(entering) AS centre,
        CASE WHEN min(entering) < max(entering) THEN stddev_pop(entering) ELSE 1 END AS spread
    FROM (SELECT *, ln(1 + greatest(coalesce(value, median), 0)) AS entering
        FROM train_values JOIN medians USING (feature))
    GROUP BY feature, median
)
SELECT feature, count(*) - count(value) AS n_missing, median, avg(coalesce(value, median)) AS mean,
    stddev_samp(coalesce(value, median)) AS std, centre AS scaler_mean, spread AS scaler_std
FROM train_values JOIN scales USING (feature)
GROUP BY feature, median, centre, spread
