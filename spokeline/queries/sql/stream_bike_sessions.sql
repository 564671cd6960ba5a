-- trips: topic_trips
WITH trips AS (
    SELECT bikeid, started_at, durationSec FROM timed_trips WHERE regexp_matches(bikeid, $not_blank)
),
openings AS (
    SELECT bikeid, started_at
    FROM trips
    QUALIFY (
        epoch(started_at - lag(started_at) OVER (PARTITION BY bikeid ORDER BY started_at)) <= 3600
    ) IS NOT TRUE
)
SELECT
    trips.bikeid,
    openings.started_at AS first_start,
    max(trips.started_at) AS last_start,
    count(*) AS tripCount,
    sum(durationSec) AS total_duration_sec
FROM trips
ASOF JOIN openings ON trips.bikeid = openings.bikeid AND trips.started_at >= openings.started_at
GROUP BY trips.bikeid, openings.started_at
