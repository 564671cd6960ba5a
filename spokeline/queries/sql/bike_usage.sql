SELECT
    bikeid,
    count(*) AS ride_count,
    sum(durationSec) AS total_duration_sec,
    count(DISTINCT trip_date) AS active_days,
    min(started_at) AS first_start,
    max(started_at) AS last_start,
    max(if(idle < 0, 0, idle)) AS longest_idle_sec
FROM (
    SELECT
        *,
        epoch(lead(started_at) OVER (PARTITION BY bikeid ORDER BY started_at) - started_at)
            - durationSec AS idle
    FROM bike_rides
)
GROUP BY bikeid
