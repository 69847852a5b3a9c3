-- Every category's levels with their counts, codes and design positions.
WITH train_levels AS (
    UNPIVOT (
        SELECT id, coalesce(COLUMNS(* EXCLUDE (
            id, total_female, total_male, night_mainland, night_zanzibar, total_cost
        )), 'Unknown')
        FROM trips_train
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
)
SELECT column_name, level, n_rows, code::INT AS code, term, position
FROM vocabulary NATURAL LEFT JOIN indicators
