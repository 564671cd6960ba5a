WITH moves AS (
    SELECT fromStation AS station, started_at AS moved_at, -1 AS bikes FROM timed_trips
    UNION ALL
    SELECT toStation, started_at + to_seconds(ceil(least(durationSec, 1e12))), 1 FROM timed_trips
),
levels AS (
    SELECT
        moved_at::DATE AS trip_date,
        station,
        (sum(bikes) OVER (PARTITION BY trip_date, station ORDER BY moved_at))::BIGINT AS gained
    FROM moves
    WHERE regexp_matches(station, $not_blank) AND year(moved_at) <= 9999
)
SELECT
    trip_date,
    station,
    greatest(-min(gained), 0) AS bikes_needed,
    greatest(max(gained), 0) AS free_docks_needed
FROM levels
GROUP BY trip_date, station
