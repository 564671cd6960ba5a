-- trips: topic_trips
SELECT bikeid, toStation AS station, started_at AS start_time, durationSec
FROM timed_trips
WHERE regexp_matches(bikeid, $not_blank) AND regexp_matches(toStation, $not_blank)
QUALIFY row_number() OVER (
    PARTITION BY bikeid
    ORDER BY started_at DESC, appended_at DESC, partition_no DESC, log_offset DESC
) = 1
