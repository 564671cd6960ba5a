-- trips: topic_trips
SELECT
    partition_no,
    log_offset,
    appended_at,
    coalesce(trip_id, '') AS trip_id,
    day,
    durationSec,
    fromStation,
    toStation
FROM valid_trips
