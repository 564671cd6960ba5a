WITH limits AS (
    SELECT
        fromStation,
        toStation,
        list_sort(list(durationSec))[(count(*) + 3) // 4] AS q1,
        list_sort(list(durationSec))[(3 * count(*) + 3) // 4] AS q3,
        q3 + 3 * (q3 - q1) AS limit_sec
    FROM valid_trips
    WHERE has_route
    GROUP BY fromStation, toStation
    HAVING count(*) >= 10
)
SELECT load_id, row_no, fromStation, toStation, durationSec, limit_sec
FROM valid_trips
JOIN limits USING (fromStation, toStation)
WHERE durationSec > limit_sec
