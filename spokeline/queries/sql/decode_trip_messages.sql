-- trips: topic_trips
SELECT partition_no, log_offset, day, durationSec, fromStation, toStation
FROM checked_trips
WHERE day IS NOT NULL AND isfinite(durationSec)
