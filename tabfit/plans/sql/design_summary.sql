-- Each prepared term's mean and population deviation in both tables.
WITH train_values AS (
    SELECT feature, CASE WHEN isfinite(written) THEN written END AS value
    FROM trips_train
    UNPIVOT INCLUDE NULLS (written FOR feature IN (total_female, total_male, night_mainland, night_zanzibar))
),
test_values AS (
    SELECT feature, CASE WHEN isfinite(written) THEN written END AS value
    FROM trips_test
    UNPIVOT INCLUDE NULLS (written FOR feature IN (total_female, total_male, night_mainland, night_zanzibar))
),
medians AS (
    SELECT feature, coalesce(median(value), 0) AS median FROM train_values GROUP BY feature
),
scales AS (
    SELECT feature, median, avg(entering) AS centre,
        CASE WHEN min(entering) < max(entering) THEN stddev_pop(entering) ELSE 1 END AS spread
    FROM (SELECT *, ln(1 + greatest(coalesce(value, median), 0)) AS entering
        FROM train_values JOIN medians USING (feature))
    GROUP BY feature, median
),
train_levels AS (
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
),
categories AS (
    SELECT column_name, row_number() OVER () AS category FROM (DESCRIBE trips_train)
),
vocabulary AS (
    SELECT category, column_name, level, count(*) AS n_rows,
        row_number() OVER (PARTITION BY category ORDER BY level) - 1 AS code
    FROM train_levels JOIN categories USING (column_name)
    GROUP BY category, column_name, level
),
indicators AS (
    SELECT *, column_name || '_' || level AS term,
        (4 + row_number() OVER (ORDER BY category, code))::INT AS position
    FROM vocabulary WHERE code > 0
),
numerics AS (
    SELECT list_position(['total_female', 'total_male', 'night_mainland', 'night_zanzibar'], feature) AS position,
        feature AS term, 'numeric' AS kind, avg(z) FILTER (is_train), stddev_pop(z) FILTER (is_train),
        avg(z) FILTER (NOT is_train), stddev_pop(z) FILTER (NOT is_train)
    FROM (SELECT *, (ln(1 + greatest(coalesce(value, median), 0)) - centre) / spread AS z
        FROM (SELECT true AS is_train, * FROM train_values UNION ALL SELECT false, * FROM test_values)
        JOIN scales USING (feature))
    GROUP BY feature
),
shares AS (
    SELECT position, term, n_rows / (SELECT count(*) FROM trips_train) AS train,
        count(id) / (SELECT count(*) FROM trips_test) AS test
    FROM indicators LEFT JOIN test_levels USING (column_name, level)
    GROUP BY position, term, n_rows
),
terms (position, term, kind, train_mean, train_std, test_mean, test_std) AS (
    SELECT 0, 'intercept', 'intercept', 1, 0, 1, 0
    UNION ALL
    FROM numerics
    UNION ALL
    SELECT position, term, 'categorical', train, sqrt(train * (1 - train)), test, sqrt(test * (1 - test))
    FROM shares
)
SELECT position::INT AS position, term, kind,
    if(abs(COLUMNS('_mean|_std')) < 1e-9, 0, COLUMNS('_mean|_std'))
FROM terms
