-- Each reading's prediction by ridge with an offset for every series but the first.
WITH RECURSIVE penalties AS (
    SELECT unnest([30])::DOUBLE AS penalty
),
cells AS (
    SELECT obs_id, coalesce(series_id::VARCHAR, 'Unknown') AS series, y, feature[2:]::INT AS j,
        CASE WHEN isfinite(written) THEN written END AS value
    FROM observations UNPIVOT INCLUDE NULLS (written FOR feature IN (x1, x2, x3, x4, x5, x6))
),
filled AS (
    SELECT obs_id, series, y, j, coalesce(value, middle, 0) AS value
    FROM cells JOIN (SELECT j, median(value) AS middle FROM cells WHERE isfinite(y) GROUP BY j) USING (j)
),
scales AS (
    SELECT j, avg(value) AS centre, CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS spread
    FROM filled WHERE isfinite(y) GROUP BY j
),
-- Term 0 is the intercept, and term 7 the response.
terms AS (
    SELECT obs_id, series, y, j, (value - centre) / spread AS value FROM filled JOIN scales USING (j)
    UNION ALL SELECT obs_id, series, y, unnest([0, 7]), unnest([1, y]) FROM filled WHERE j = 1
),
taught AS (FROM terms WHERE isfinite(y)),
sums AS (
    SELECT penalty, series, j, total, 1 / (n + penalty) AS share
    FROM (SELECT series, j, sum(value) AS total, count(*) AS n FROM taught GROUP BY ALL), penalties
    WHERE series > (SELECT min(series) FROM taught)
),
entries AS (
    SELECT penalty, i, j, v + CASE WHEN i = j AND i BETWEEN 1 AND 6 THEN penalty ELSE 0 END AS v
    FROM (SELECT a.j AS i, b.j, sum(a.value * b.value) AS v FROM taught a JOIN taught b USING (obs_id) GROUP BY ALL),
        penalties
    UNION ALL SELECT penalty, a.j, b.j, -a.total * b.total * a.share FROM sums a JOIN sums b USING (penalty, series)
),
-- Gauss-Jordan elimination leaves the inverse in place, and the coefficients in column 7.
swept AS (
    SELECT penalty, 0 AS k, i, j, sum(v) AS v FROM entries GROUP BY penalty, i, j
    UNION ALL
    SELECT penalty, k + 1, i, j, CASE WHEN i = k AND j = k THEN 1 / corner WHEN i = k THEN v / corner
        WHEN j = k THEN -v / corner ELSE v - beside * above / corner END
    FROM (SELECT *, max(if(i = k AND j = k, v, NULL)) OVER (PARTITION BY penalty) AS corner,
        max(if(j = k, v, NULL)) OVER (PARTITION BY penalty, i) AS beside,
        max(if(i = k, v, NULL)) OVER (PARTITION BY penalty, j) AS above FROM swept)
    WHERE k < 7
),
weights AS (SELECT penalty, i AS j, if(i = 7, -1, v) AS weight FROM swept WHERE k = 7 AND swept.j = 7),
offsets AS (
    SELECT series, -sum(total * share * weight) AS effect FROM sums JOIN weights USING (j) GROUP BY series
    UNION ALL SELECT min(series), 0 FROM taught
)
SELECT obs_id, sum(value * weight) + coalesce(effect, 0) AS prediction, (effect IS NULL)::INT AS n_unseen
FROM terms JOIN weights USING (j) LEFT JOIN offsets USING (series)
WHERE j < 7
GROUP BY obs_id, effect
