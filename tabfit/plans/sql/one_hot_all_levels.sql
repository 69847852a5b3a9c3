-- The test trips with an indicator for every training level.
WITH train_levels AS (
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
indicators AS (
    SELECT column_name, level, (row_number() OVER (ORDER BY category, level) - 1)::INT AS position
    FROM train_levels JOIN categories USING (column_name)
    GROUP BY category, column_name, level
),
encoded AS (
    SELECT id, coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS ones
    FROM test_levels LEFT JOIN indicators USING (column_name, level)
    GROUP BY id
)
SELECT id, ones, (SELECT count(*) FROM indicators)::INT AS width FROM encoded
