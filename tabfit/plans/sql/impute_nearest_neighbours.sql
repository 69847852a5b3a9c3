-- Each gap as the mean of the five nearest complete readings and their ties, by comparing all pairs.
WITH cells AS (
    SELECT obs_id, name, CASE WHEN isfinite(written) THEN written END AS value
    FROM observations UNPIVOT INCLUDE NULLS (written FOR name IN (x1, x2, x3, x4, x5, x6))
),
marked AS (SELECT *, 6 - count(value) OVER (PARTITION BY obs_id) AS n_filled FROM cells),
donors AS (
    SELECT obs_id AS donor, name, value AS given,
        CASE WHEN min(value) OVER own < max(value) OVER own THEN stddev_pop(value) OVER own ELSE 1 END AS scale
    FROM marked WHERE n_filled = 0
    WINDOW own AS (PARTITION BY name)
),
distances AS (
    SELECT obs_id, donor, sqrt(coalesce(sum(((value - given) / scale) ** 2), 0)) AS distance
    FROM marked JOIN donors USING (name) WHERE n_filled > 0
    GROUP BY obs_id, donor
),
limits AS (SELECT obs_id, min(distance, 5)[-1] + 1e-9 AS radius FROM distances GROUP BY obs_id),
fills AS (
    SELECT obs_id, name, count(*) AS n_neighbours, CASE WHEN abs(avg(given)) >= 1e-12 THEN avg(given) END AS fill
    FROM distances JOIN limits USING (obs_id) JOIN donors USING (donor) WHERE distance <= radius
    GROUP BY obs_id, name
),
filled AS (
    SELECT obs_id, list(coalesce(value, fill, 0) ORDER BY name) AS x,
        max(n_filled)::INT AS n_filled, coalesce(max(n_neighbours), 0) AS n_neighbours
    FROM marked LEFT JOIN fills USING (obs_id, name)
    GROUP BY obs_id
)
SELECT obs_id, x[1] AS x1, x[2] AS x2, x[3] AS x3, x[4] AS x4, x[5] AS x5, x[6] AS x6, n_filled, n_neighbours
FROM filled
