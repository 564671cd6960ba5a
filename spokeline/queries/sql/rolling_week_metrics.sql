SELECT
    trip_date,
    count(*) AS tripCount,
    (sum(count(*)) OVER this_week)::BIGINT AS week_trips,
    sum(sum(durationSec)) OVER this_week / week_trips AS week_avg_duration_sec,
    coalesce(sum(count(*)) OVER last_week, 0)::BIGINT AS previous_week_trips
FROM timed_trips
GROUP BY trip_date
WINDOW
    this_week AS (ORDER BY trip_date RANGE INTERVAL 6 DAYS PRECEDING),
    last_week AS (
        ORDER BY trip_date RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
    )
