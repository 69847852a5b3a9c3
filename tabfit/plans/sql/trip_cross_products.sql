-- Sums of products of the unscaled terms and the log cost.
WITH labelled AS MATERIALIZED (
    SELECT row_number() OVER () AS trip, * FROM trips_train WHERE isfinite(total_cost)
),
train_values AS (
    SELECT trip, feature, CASE WHEN isfinite(written) THEN written END AS value
    FROM labelled
    UNPIVOT INCLUDE NULLS (written FOR feature IN (total_female, total_male, night_mainland, night_zanzibar))
),
medians AS (
    SELECT feature, coalesce(median(value), 0) AS median FROM train_values GROUP BY feature
),
train_levels AS (
    UNPIVOT (
        SELECT trip, coalesce(COLUMNS(* EXCLUDE (
            trip, id, total_female, total_male, night_mainland, night_zanzibar, total_cost
        )), 'Unknown')
        FROM labelled
    ) ON COLUMNS(* EXCLUDE (trip)) INTO NAME column_name VALUE level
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
entries (trip, position, term, value) AS (
    SELECT trip, 0, 'intercept', 1 FROM labelled
    UNION ALL
    SELECT trip, list_position(['total_female', 'total_male', 'night_mainland', 'night_zanzibar'], feature),
        feature, ln(1 + greatest(coalesce(value, median), 0))
    FROM train_values JOIN medians USING (feature)
    UNION ALL
    SELECT trip, position, term, 1 FROM train_levels JOIN indicators USING (column_name, level)
    UNION ALL
    SELECT trip, 5 + (SELECT count(*) FROM indicators), 'target', ln(1 + greatest(total_cost, 0))
    FROM labelled
)
SELECT a.position::INT AS i, b.position::INT AS j, a.term AS term_i, b.term AS term_j,
    sum(a.value * b.value) AS total
FROM entries a JOIN entries b ON a.trip = b.trip AND a.position <= b.position
GROUP BY i, j, term_i, term_j
HAVING total != 0
