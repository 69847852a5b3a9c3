-- Design rows of the complete trips of both tables, learned from the complete training trips.
WITH trips AS MATERIALIZED (
    SELECT {'split': split, 'number': row_number() OVER ()} AS trip, * EXCLUDE (split)
    FROM (SELECT 'train' AS split, * FROM trips_train
        WHERE COLUMNS(* EXCLUDE (id)) IS NOT NULL
            AND isfinite(total_female + total_male + night_mainland + night_zanzibar + total_cost)
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM trips_test
        WHERE COLUMNS(* EXCLUDE (id)) IS NOT NULL
            AND isfinite(total_female + total_male + night_mainland + night_zanzibar))
),
all_values AS (
    SELECT trip, feature, CASE WHEN isfinite(written) THEN written END AS value
    FROM trips
    UNPIVOT INCLUDE NULLS (written FOR feature IN (total_female, total_male, night_mainland, night_zanzibar))
),
train_values AS (
    FROM all_values WHERE trip.split = 'train'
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
),
scaled AS (
    SELECT trip,
        any_value(z) FILTER (feature = 'total_female') AS total_female,
        any_value(z) FILTER (feature = 'total_male') AS total_male,
        any_value(z) FILTER (feature = 'night_mainland') AS night_mainland,
        any_value(z) FILTER (feature = 'night_zanzibar') AS night_zanzibar
    FROM (SELECT *, (ln(1 + greatest(coalesce(value, median), 0)) - centre) / spread AS z
        FROM all_values JOIN scales USING (feature))
    GROUP BY trip
),
all_levels AS (
    UNPIVOT (
        SELECT trip, coalesce(COLUMNS(* EXCLUDE (
            trip, id, total_female, total_male, night_mainland, night_zanzibar, total_cost
        )), 'Unknown')
        FROM trips
    ) ON COLUMNS(* EXCLUDE (trip)) INTO NAME column_name VALUE level
),
train_levels AS (
    FROM all_levels WHERE trip.split = 'train'
),
categories AS (
    SELECT column_name, row_number() OVER () AS category FROM (DESCRIBE trips_train)
),
vocabulary AS (
    SELECT category, column_name, level, count(*) AS n_rows,
        row_number() OVER (PARTITION BY category ORDER BY level) - 1 AS code
    FROM train_levels JOIN categories USING (column_name)
    GROUP BY category, column_name, level
),
indicators AS (
    SELECT *, column_name || '_' || level AS term,
        (4 + row_number() OVER (ORDER BY category, code))::INT AS position
    FROM vocabulary WHERE code > 0
),
encoded AS (
    SELECT trip, coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS ones
    FROM all_levels LEFT JOIN indicators USING (column_name, level)
    GROUP BY trip
)
SELECT trip.split AS split, id, scaled.* EXCLUDE (trip), ones,
    CASE WHEN isfinite(total_cost) THEN total_cost END AS total_cost
FROM trips JOIN scaled USING (trip) JOIN encoded USING (trip)
