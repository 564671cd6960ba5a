SELECT
    fromStation AS station,
    isodow(started_at)::INTEGER AS weekday,
    hour(started_at)::INTEGER AS start_hour,
    count(*) AS tripCount,
    avg(durationSec) AS avgTripDurationSec,
    count(*) / sum(count(*)) OVER (PARTITION BY fromStation) AS station_share
FROM timed_trips
WHERE has_start
GROUP BY fromStation, weekday, start_hour
