-- The test trips with training medians and 'Unknown' in their gaps.
WITH medians AS (
    SELECT
        coalesce(median(total_female) FILTER (isfinite(total_female)), 0) AS total_female,
        coalesce(median(total_male) FILTER (isfinite(total_male)), 0) AS total_male,
        coalesce(median(night_mainland) FILTER (isfinite(night_mainland)), 0) AS night_mainland,
        coalesce(median(night_zanzibar) FILTER (isfinite(night_zanzibar)), 0) AS night_zanzibar
    FROM trips_train
)
SELECT id,
    coalesce(country, 'Unknown') AS country,
    coalesce(age_group, 'Unknown') AS age_group,
    coalesce(travel_with, 'Unknown') AS travel_with,
    if(isfinite(total_female), total_female, (SELECT total_female FROM medians)) AS total_female,
    if(isfinite(total_male), total_male, (SELECT total_male FROM medians)) AS total_male,
    coalesce(purpose, 'Unknown') AS purpose,
    coalesce(main_activity, 'Unknown') AS main_activity,
    coalesce(info_source, 'Unknown') AS info_source,
    coalesce(tour_arrangement, 'Unknown') AS tour_arrangement,
    coalesce(package_transport_int, 'Unknown') AS package_transport_int,
    coalesce(package_accomodation, 'Unknown') AS package_accomodation,
    coalesce(package_food, 'Unknown') AS package_food,
    coalesce(package_transport_tz, 'Unknown') AS package_transport_tz,
    coalesce(package_sightseeing, 'Unknown') AS package_sightseeing,
    coalesce(package_guided_tour, 'Unknown') AS package_guided_tour,
    coalesce(package_insurance, 'Unknown') AS package_insurance,
    if(isfinite(night_mainland), night_mainland, (SELECT night_mainland FROM medians)) AS night_mainland,
    if(isfinite(night_zanzibar), night_zanzibar, (SELECT night_zanzibar FROM medians)) AS night_zanzibar,
    coalesce(payment_mode, 'Unknown') AS payment_mode,
    coalesce(first_trip_tz, 'Unknown') AS first_trip_tz,
    coalesce(most_impressing, 'Unknown') AS most_impressing,
    (21 - list_count(list_value(*COLUMNS(* EXCLUDE (
        id, total_female, total_male, night_mainland, night_zanzibar
    )))) - len(list_filter(
        [total_female, total_male, night_mainland, night_zanzibar], lambda x: isfinite(x)
    )))::INT AS n_filled
FROM trips_test
