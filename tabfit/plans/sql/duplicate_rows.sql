-- Rows that repeat another row in full, per table.
WITH counts AS (
    SELECT 'trips_train' AS table_name, (SELECT count(*) FROM trips_train) AS n_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM trips_train)) AS n_distinct
    UNION ALL
    SELECT 'trips_test' AS table_name, (SELECT count(*) FROM trips_test) AS n_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM trips_test)) AS n_distinct
    UNION ALL
    SELECT 'trip_feed' AS table_name, (SELECT count(*) FROM trip_feed) AS n_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_feed)) AS n_distinct
)
SELECT *, n_rows - n_distinct AS n_duplicates FROM counts
