-- Null and non-finite values per table and column.
WITH train_counts AS (
    UNPIVOT (
        SELECT 'train' AS split, count(*) AS n, count_if(
            COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND NOT isfinite(TRY_CAST(COLUMNS(*) AS DOUBLE))
        )
        FROM trips_train
    ) ON COLUMNS(* EXCLUDE (split, n)) INTO NAME column_name VALUE missing
),
test_counts AS (
    UNPIVOT (
        SELECT 'test' AS split, count(*) AS n, count_if(
            COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND NOT isfinite(TRY_CAST(COLUMNS(*) AS DOUBLE))
        )
        FROM trips_test
    ) ON COLUMNS(* EXCLUDE (split, n)) INTO NAME column_name VALUE missing
)
SELECT split, column_name, missing::BIGINT AS missing_count, 100 * missing::DOUBLE / n AS missing_pct,
    missing_pct >= 5 AS high,
    (row_number() OVER (PARTITION BY split ORDER BY missing DESC, column_name))::INT AS rank
FROM (FROM train_counts UNION ALL FROM test_counts)
WHERE missing > 0
