-- trips: topic_trips
SELECT
    partition_no,
    log_offset,
    CASE
        WHEN regexp_matches(msg_value, $not_blank) IS NOT TRUE THEN 'empty'
        WHEN NOT is_object THEN 'not_object'
        WHEN regexp_matches(day, $not_blank) IS NOT TRUE THEN 'no_day'
        WHEN isfinite(durationSec) IS NOT TRUE THEN 'bad_duration'
        ELSE 'negative_duration'
    END AS reason,
    msg_key,
    msg_value
FROM checked_trips
WHERE NOT is_valid
