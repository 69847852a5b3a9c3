-- The test trips' prepared numerics, their products, and their indicators.
WITH train_values AS (
    SELECT feature, CASE WHEN isfinite(written) THEN written END AS value
    FROM trips_train
    UNPIVOT INCLUDE NULLS (written FOR feature IN (total_female, total_male, night_mainland, night_zanzibar))
),
test_values AS (
    SELECT id, feature, CASE WHEN isfinite(written) THEN written END AS value
    FROM trips_test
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
),
scaled AS (
    SELECT id,
        any_value(z) FILTER (feature = 'total_female') AS t1,
        any_value(z) FILTER (feature = 'total_male') AS t2,
        any_value(z) FILTER (feature = 'night_mainland') AS t3,
        any_value(z) FILTER (feature = 'night_zanzibar') AS t4
    FROM (SELECT *, (ln(1 + greatest(coalesce(value, median), 0)) - centre) / spread AS z
        FROM test_values JOIN scales USING (feature))
    GROUP BY id
),
train_levels AS (
    UNPIVOT (
        SELECT id, coalesce(COLUMNS(* EXCLUDE (
            id, total_female, total_male, night_mainland, night_zanzibar, total_cost
        )), 'Unknown')
        FROM trips_train
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE level
),
test_levels AS (
    UNPIVOT (
        SELECT id, coalesce(COLUMNS(* EXCLUDE (
            id, total_female, total_male, night_mainland, night_zanzibar
        )), 'Unknown')
        FROM trips_test
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE level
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
        (14 + row_number() OVER (ORDER BY category, code))::INT AS position
    FROM vocabulary WHERE code > 0
),
encoded AS (
    SELECT id, coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS ones
    FROM test_levels LEFT JOIN indicators USING (column_name, level)
    GROUP BY id
)
SELECT id, t1, t2, t3, t4,
    t1 * t1 AS t11, t1 * t2 AS t12, t1 * t3 AS t13, t1 * t4 AS t14, t2 * t2 AS t22, t2 * t3 AS t23,
    t2 * t4 AS t24, t3 * t3 AS t33, t3 * t4 AS t34, t4 * t4 AS t44,
    ones
FROM scaled JOIN encoded USING (id)
