SELECT day, avg(durationSec) AS avgTripDurationSec, count(*) AS tripCount
FROM valid_trips
GROUP BY day
