-- trips: topic_trips
SELECT
    trip_date,
    appended_at::DATE - trip_date AS days_late,
    count(*) AS tripCount,
    sum(count(*)) OVER (PARTITION BY trip_date ORDER BY days_late)
        / sum(count(*)) OVER (PARTITION BY trip_date) AS known_share
FROM timed_trips
GROUP BY trip_date, days_late
