-- All monomials up to degree three in the z-scored numerics.
WITH labelled AS MATERIALIZED (
    SELECT row_number() OVER () AS trip, * FROM trips_train WHERE isfinite(total_cost) AND total_cost > -1
),
train_values AS (
    SELECT trip, feature, CASE WHEN isfinite(written) THEN written END AS value
    FROM labelled
    UNPIVOT INCLUDE NULLS (written FOR feature IN (total_female, total_male, night_mainland, night_zanzibar))
),
medians AS (
    SELECT feature, coalesce(median(value), 0) AS median FROM train_values GROUP BY feature
),
scales AS (
    SELECT feature, median, avg(entering) AS centre,
        CASE WHEN min(entering) < max(entering) THEN stddev_pop(entering) ELSE 1 END AS spread
    FROM (SELECT *, coalesce(value, median) AS entering
        FROM train_values JOIN medians USING (feature))
    GROUP BY feature, median
),
scaled AS (
    SELECT trip,
        any_value(z) FILTER (feature = 'total_female') AS t1,
        any_value(z) FILTER (feature = 'total_male') AS t2,
        any_value(z) FILTER (feature = 'night_mainland') AS t3,
        any_value(z) FILTER (feature = 'night_zanzibar') AS t4
    FROM (SELECT *, (coalesce(value, median) - centre) / spread AS z
        FROM train_values JOIN scales USING (feature))
    GROUP BY trip
)
SELECT id, t1, t2, t3, t4,
    t1 * t1 AS t11, t1 * t2 AS t12, t1 * t3 AS t13, t1 * t4 AS t14, t2 * t2 AS t22, t2 * t3 AS t23,
    t2 * t4 AS t24, t3 * t3 AS t33, t3 * t4 AS t34, t4 * t4 AS t44, t1 * t1 * t1 AS t111,
    t1 * t1 * t2 AS t112, t1 * t1 * t3 AS t113, t1 * t1 * t4 AS t114, t1 * t2 * t2 AS t122,
    t1 * t2 * t3 AS t123, t1 * t2 * t4 AS t124, t1 * t3 * t3 AS t133, t1 * t3 * t4 AS t134,
    t1 * t4 * t4 AS t144, t2 * t2 * t2 AS t222, t2 * t2 * t3 AS t223, t2 * t2 * t4 AS t224,
    t2 * t3 * t3 AS t233, t2 * t3 * t4 AS t234, t2 * t4 * t4 AS t244, t3 * t3 * t3 AS t333,
    t3 * t3 * t4 AS t334, t3 * t4 * t4 AS t344, t4 * t4 * t4 AS t444
FROM labelled JOIN scaled USING (trip)
