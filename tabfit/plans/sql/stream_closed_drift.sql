-- The numerics of each closed day's on-time messages against the training profile.
WITH train_values AS (
    SELECT feature, CASE WHEN isfinite(written) THEN written END AS value
    FROM trips_train
    UNPIVOT INCLUDE NULLS (written FOR feature IN (total_female, total_male, night_mainland, night_zanzibar))
),
medians AS (
    SELECT feature, coalesce(median(value), 0) AS median FROM train_values GROUP BY feature
),
training AS (
    SELECT feature, avg(coalesce(value, median)) AS train_mean, stddev_samp(coalesce(value, median)) AS train_std
    FROM train_values JOIN medians USING (feature) GROUP BY feature
),
messages AS (
    SELECT DISTINCT ON (message_id) make_timestamp(epoch_us(interviewed_at))::DATE AS day,
        epoch_us(day + 2) AS deadline, epoch_us(sent_at) < deadline AS on_time, *
    FROM trip_feed WHERE deadline <= (SELECT max(epoch_us(sent_at)) FROM trip_feed)
),
feed_values AS (
    SELECT day, on_time, feature, CASE WHEN on_time AND isfinite(written) THEN written END AS value
    FROM messages
    UNPIVOT INCLUDE NULLS (written FOR feature IN (total_female, total_male, night_mainland, night_zanzibar))
)
SELECT day, feature, count(*) FILTER (on_time) AS n_on_time, count(*) FILTER (NOT on_time) AS n_late,
    (n_on_time - count(value)) / nullif(n_on_time, 0) AS null_rate,
    avg(value) AS mean, stddev_samp(value) AS std, train_mean, train_std,
    (mean - train_mean) / nullif(train_std, 0) AS shift
FROM feed_values JOIN training USING (feature)
GROUP BY day, feature, train_mean, train_std
