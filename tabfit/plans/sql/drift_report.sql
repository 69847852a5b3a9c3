-- The two-sample Kolmogorov-Smirnov test of each numeric between the tables.
WITH both_tables AS (
    SELECT true AS is_train, * FROM trips_train UNION ALL BY NAME SELECT false AS is_train, * FROM trips_test
),
present AS (
    SELECT is_train, variable, value
    FROM both_tables UNPIVOT (value FOR variable IN (total_female, total_male, night_mainland, night_zanzibar))
    WHERE isfinite(value)
),
shares AS (
    SELECT variable, count(*) FILTER (is_train) OVER whole AS n_train,
        count(*) FILTER (NOT is_train) OVER whole AS n_test,
        count(*) FILTER (is_train) OVER below / nullif(n_train, 0)
            - count(*) FILTER (NOT is_train) OVER below / nullif(n_test, 0) AS gap
    FROM present
    WINDOW whole AS (PARTITION BY variable), below AS (PARTITION BY variable ORDER BY value)
),
distances AS (
    SELECT variable, n_train, n_test, max(abs(gap)) AS ks_stat,
        ks_stat * sqrt(n_train::DOUBLE * n_test / (n_train + n_test)) AS scaled
    FROM shares GROUP BY variable, n_train, n_test
),
tails AS (
    SELECT *, CASE WHEN scaled < 0.01 THEN 1
        ELSE list_sum([2 * pow(-1, k - 1) * exp(-2 * pow(k * scaled, 2)) FOR k IN range(1, 1000)]) END AS tail
    FROM distances
),
variables AS (
    SELECT unnest(['total_female', 'total_male', 'night_mainland', 'night_zanzibar']) AS variable
)
SELECT variable AS feature, coalesce(n_train, 0) AS n_train, coalesce(n_test, 0) AS n_test, ks_stat,
    CASE WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value, tail < 0.05 AS shifted
FROM variables LEFT JOIN tails USING (variable)
