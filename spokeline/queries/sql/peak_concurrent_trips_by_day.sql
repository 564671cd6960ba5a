WITH spans AS (
    SELECT started_at, epoch(started_at) AS begins, begins + ceil(durationSec) AS ends
    FROM timed_trips
    WHERE durationSec > 0
)
SELECT
    moments.started_at::DATE AS trip_date,
    count(*) AS peak_trips,
    moments.started_at AS peak_time
FROM (SELECT DISTINCT started_at, begins FROM spans) AS moments
JOIN spans ON spans.begins <= moments.begins AND moments.begins < spans.ends
GROUP BY moments.started_at
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY peak_trips DESC, peak_time) = 1
