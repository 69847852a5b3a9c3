-- The labelled trips with filled numerics, ranked levels and the log cost.
WITH labelled AS (
    FROM trips_train WHERE isfinite(total_cost) AND total_cost > -1
),
medians AS (
    SELECT
        coalesce(median(total_female) FILTER (isfinite(total_female)), 0) AS total_female,
        coalesce(median(total_male) FILTER (isfinite(total_male)), 0) AS total_male,
        coalesce(median(night_mainland) FILTER (isfinite(night_mainland)), 0) AS night_mainland,
        coalesce(median(night_zanzibar) FILTER (isfinite(night_zanzibar)), 0) AS night_zanzibar
    FROM labelled
)
SELECT id,
    (dense_rank() OVER (ORDER BY coalesce(country, 'Unknown')) - 1)::INT AS country,
    (dense_rank() OVER (ORDER BY coalesce(age_group, 'Unknown')) - 1)::INT AS age_group,
    (dense_rank() OVER (ORDER BY coalesce(travel_with, 'Unknown')) - 1)::INT AS travel_with,
    if(isfinite(total_female), total_female, (SELECT total_female FROM medians)) AS total_female,
    if(isfinite(total_male), total_male, (SELECT total_male FROM medians)) AS total_male,
    (dense_rank() OVER (ORDER BY coalesce(purpose, 'Unknown')) - 1)::INT AS purpose,
    (dense_rank() OVER (ORDER BY coalesce(main_activity, 'Unknown')) - 1)::INT AS main_activity,
    (dense_rank() OVER (ORDER BY coalesce(info_source, 'Unknown')) - 1)::INT AS info_source,
    (dense_rank() OVER (ORDER BY coalesce(tour_arrangement, 'Unknown')) - 1)::INT AS tour_arrangement,
    (dense_rank() OVER (ORDER BY coalesce(package_transport_int, 'Unknown')) - 1)::INT AS package_transport_int,
    (dense_rank() OVER (ORDER BY coalesce(package_accomodation, 'Unknown')) - 1)::INT AS package_accomodation,
    (dense_rank() OVER (ORDER BY coalesce(package_food, 'Unknown')) - 1)::INT AS package_food,
    (dense_rank() OVER (ORDER BY coalesce(package_transport_tz, 'Unknown')) - 1)::INT AS package_transport_tz,
    (dense_rank() OVER (ORDER BY coalesce(package_sightseeing, 'Unknown')) - 1)::INT AS package_sightseeing,
    (dense_rank() OVER (ORDER BY coalesce(package_guided_tour, 'Unknown')) - 1)::INT AS package_guided_tour,
    (dense_rank() OVER (ORDER BY coalesce(package_insurance, 'Unknown')) - 1)::INT AS package_insurance,
    if(isfinite(night_mainland), night_mainland, (SELECT night_mainland FROM medians)) AS night_mainland,
    if(isfinite(night_zanzibar), night_zanzibar, (SELECT night_zanzibar FROM medians)) AS night_zanzibar,
    (dense_rank() OVER (ORDER BY coalesce(payment_mode, 'Unknown')) - 1)::INT AS payment_mode,
    (dense_rank() OVER (ORDER BY coalesce(first_trip_tz, 'Unknown')) - 1)::INT AS first_trip_tz,
    (dense_rank() OVER (ORDER BY coalesce(most_impressing, 'Unknown')) - 1)::INT AS most_impressing,
    ln(1 + total_cost) AS log_cost
FROM labelled
