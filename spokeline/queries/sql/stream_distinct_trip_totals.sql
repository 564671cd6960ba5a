-- trips: topic_trips
SELECT day, avg(durationSec) AS avgTripDurationSec, count(*) AS tripCount
FROM (
    SELECT *
    FROM valid_trips
    QUALIFY regexp_matches(trip_id, $not_blank) IS NOT TRUE
        OR row_number() OVER (
            PARTITION BY trip_id ORDER BY appended_at DESC, partition_no DESC, log_offset DESC
        ) = 1
)
GROUP BY day
