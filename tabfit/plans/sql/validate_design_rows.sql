-- Each design matrix's width, and its rows by the first flaw that they have.
WITH widths AS (
    SELECT design, len(x) AS width FROM design_rows WHERE len(x) > 0
    GROUP BY design, width
    QUALIFY row_number() OVER (PARTITION BY design ORDER BY count(*) DESC, width) = 1
),
classified AS (
    SELECT design, width, x[1] AS first_entry,
        CASE WHEN NOT coalesce(len(x) = width, false) THEN 'ragged'
            WHEN len([v FOR v IN x IF isfinite(v)]) < width THEN 'bad_x'
            WHEN NOT coalesce(isfinite(y), false) THEN 'bad_y'
            ELSE 'usable' END AS class
    FROM design_rows LEFT JOIN widths USING (design)
)
SELECT design, width::INT AS width, count(*) AS n_rows, count(*) FILTER (class = 'ragged') AS n_ragged,
    count(*) FILTER (class = 'bad_x') AS n_bad_x, count(*) FILTER (class = 'bad_y') AS n_bad_y,
    count(*) FILTER (class = 'usable') AS n_usable,
    coalesce(bool_and(first_entry = 1) FILTER (class = 'usable'), false) AS has_intercept,
    coalesce(n_usable > width, false) AS enough_rows
FROM classified GROUP BY design, width
