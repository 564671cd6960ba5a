WITH kept AS (
    SELECT * FROM last_trip_versions
    UNION ALL
    SELECT * FROM valid_trips WHERE regexp_matches(trip_id, $not_blank) IS NOT TRUE
),
totals AS (
    SELECT day, avg(durationSec) AS avgTripDurationSec, count(*) AS tripCount
    FROM kept
    GROUP BY ALL
),
top_start AS (
    SELECT day, fromStation AS topStartStation, count(*) AS topStartTripCount
    FROM kept
    WHERE has_start
    GROUP BY day, fromStation
    QUALIFY row_number() OVER (
        PARTITION BY day ORDER BY count(*) DESC, regexp_replace(fromStation, $utf16_order)
    ) = 1
),
traffic AS (
    SELECT day, station, count(*) AS count
    FROM (SELECT *, unnest([fromStation, toStation]) AS station FROM kept WHERE has_route)
    GROUP BY ALL
),
busiest AS (
    SELECT
        day,
        list(
            {'station': station, 'count': count}
            ORDER BY count DESC, regexp_replace(station, $utf16_order)
        )[:3] AS topStations
    FROM traffic
    GROUP BY ALL
)
SELECT * FROM totals LEFT JOIN top_start USING (day) LEFT JOIN busiest USING (day)
