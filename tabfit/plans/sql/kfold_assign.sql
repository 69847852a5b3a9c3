-- Five consecutive folds in digest order, under both rules for the remainder.
WITH ordered AS (
    SELECT id, row_number() OVER (ORDER BY md5('42:' || id), id) - 1 AS place, count(*) OVER () AS n
    FROM trips_train
)
SELECT id, (ntile(5) OVER (ORDER BY place) - 1)::INT AS fold,
    least(place // (n // 5), 4)::INT AS fold_rest_last
FROM ordered
