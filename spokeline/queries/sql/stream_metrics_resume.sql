-- trips: topic_trips
WITH seen AS (
    SELECT *, unnest(if(appended_at < '2024-11-15', [1, 2], [2]))::BIGINT AS run_no FROM valid_trips
),
totals AS (
    SELECT run_no, day, avg(durationSec) AS avgTripDurationSec, count(*) AS tripCount
    FROM seen
    GROUP BY ALL
),
top_start AS (
    SELECT run_no, day, fromStation AS topStartStation, count(*) AS topStartTripCount
    FROM seen
    WHERE has_start
    GROUP BY run_no, day, fromStation
    QUALIFY row_number() OVER (
        PARTITION BY run_no, day ORDER BY count(*) DESC, regexp_replace(fromStation, $utf16_order)
    ) = 1
),
traffic AS (
    SELECT run_no, day, station, count(*) AS count
    FROM (SELECT *, unnest([fromStation, toStation]) AS station FROM seen WHERE has_route)
    GROUP BY ALL
),
busiest AS (
    SELECT
        run_no, day,
        list(
            {'station': station, 'count': count}
            ORDER BY count DESC, regexp_replace(station, $utf16_order)
        )[:3] AS topStations
    FROM traffic
    GROUP BY ALL
)
SELECT * FROM totals LEFT JOIN top_start USING (run_no, day) LEFT JOIN busiest USING (run_no, day)
