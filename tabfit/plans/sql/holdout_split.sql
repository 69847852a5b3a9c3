-- The first 80% of the trips in digest order are dev, and the first 20% the validation set.
WITH ordered AS (
    SELECT id, row_number() OVER (ORDER BY md5('42:' || id), id) - 1 AS place, count(*) OVER () AS n
    FROM trips_train
)
SELECT id, CASE WHEN place < n * 4 // 5 THEN 'dev' ELSE 'holdout' END AS split,
    place < n // 5 AS is_validation
FROM ordered
