-- Pearson's correlation of each pair of numbers, over the rows that have both.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS trip, * FROM trips_train
),
present AS (
    SELECT trip, variable, value
    FROM numbered UNPIVOT (value FOR variable IN (total_female, total_male, night_mainland, night_zanzibar, total_cost))
    WHERE isfinite(value)
),
pairs AS (
    SELECT a.variable AS column_a, b.variable AS column_b, count(*) AS n_pairs,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END
            AS correlation
    FROM present a JOIN present b USING (trip)
    GROUP BY column_a, column_b
),
cells AS (
    SELECT column_a, unnest(names) AS column_b
    FROM (SELECT ['total_female', 'total_male', 'night_mainland', 'night_zanzibar', 'total_cost'] AS names,
        unnest(names) AS column_a)
)
SELECT column_a, column_b, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM cells LEFT JOIN pairs USING (column_a, column_b)
