WITH names AS (SELECT DISTINCT station_name, group_name FROM identity_groups),
renamed AS (
    SELECT
        day,
        durationSec,
        has_start,
        has_route,
        coalesce(origin.group_name, fromStation) AS fromStation,
        coalesce(destination.group_name, toStation) AS toStation
    FROM valid_trips
    LEFT JOIN names AS origin ON origin.station_name = valid_trips.fromStation
    LEFT JOIN names AS destination ON destination.station_name = valid_trips.toStation
),
totals AS (
    SELECT day, avg(durationSec) AS avgTripDurationSec, count(*) AS tripCount
    FROM renamed
    GROUP BY ALL
),
top_start AS (
    SELECT day, fromStation AS topStartStation, count(*) AS topStartTripCount
    FROM renamed
    WHERE has_start
    GROUP BY day, fromStation
    QUALIFY row_number() OVER (
        PARTITION BY day ORDER BY count(*) DESC, regexp_replace(fromStation, $utf16_order)
    ) = 1
),
traffic AS (
    SELECT day, station, count(*) AS count
    FROM (SELECT *, unnest([fromStation, toStation]) AS station FROM renamed WHERE has_route)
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
