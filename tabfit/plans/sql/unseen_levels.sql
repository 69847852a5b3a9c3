-- Test levels that the same column never has in training.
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
)
SELECT column_name, level, count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM trips_test) AS pct
FROM test_levels ANTI JOIN train_levels USING (column_name, level)
GROUP BY column_name, level
