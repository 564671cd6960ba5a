-- trips: topic_trips
SELECT
    partition_no,
    log_offset,
    day,
    count(*) OVER so_far AS tripCount,
    avg(durationSec) OVER so_far AS avgTripDurationSec
FROM valid_trips
WINDOW so_far AS (PARTITION BY day ORDER BY appended_at, partition_no, log_offset)
