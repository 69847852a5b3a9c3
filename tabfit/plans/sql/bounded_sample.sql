-- The first 1200 trips in digest order.
SELECT (row_number() OVER (ORDER BY md5('42:' || id), id))::INT AS sample_rank, *
FROM trips_train
QUALIFY sample_rank <= 1200
