SELECT
    bikeid,
    earlier.started_at AS first_start,
    later.started_at AS second_start,
    least(earlier.durationSec - epoch(second_start - first_start), later.durationSec) AS overlap_sec
FROM bike_rides AS earlier
JOIN bike_rides AS later USING (bikeid)
WHERE second_start > first_start AND epoch(second_start - first_start) < earlier.durationSec
